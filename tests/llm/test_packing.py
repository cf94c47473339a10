"""Packing: every id lies in exactly one piece, and windows are nearly full."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from biotables.llm import packing as P
from biotables.llm.tokens import tokenizer_path
from tests.llm.texts import ODD_TEXTS, SPECIAL, documents, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_best_fit_takes_the_tightest_window():
    number, offset = P.best_fit_decreasing(np.array([6, 5, 4, 4, 1]), 10)
    assert number.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 9]


def test_best_fit_equals_a_plain_search():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 101, 800)
    number, _ = P.best_fit_decreasing(lengths, 100)
    free = []
    for length in sorted(lengths.tolist(), reverse=True):
        fits = [i for i, f in enumerate(free) if f >= length]
        if fits:
            free[min(fits, key=free.__getitem__)] -= length
        else:
            free.append(100 - length)
    assert sorted(free) == sorted((100 - np.bincount(number, weights=lengths)).astype(int).tolist())


def test_every_id_lies_in_one_piece(spark):
    texts = [*ODD_TEXTS, *SPECIAL, *(words(s, 5 + 13 * s) for s in range(60)), "same text", "same text"]
    rows = P.pack_documents(documents(spark, texts), tokenizer_path("word_bpe_49k.json")).collect()
    plain = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    pieces, filled = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        filled[r.sequence_id].append((r.offset, r.length))
    assert sorted(pieces) == list(range(len(texts)))
    for i, text in enumerate(texts):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for spans in filled.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))]
        assert sum(n for _, n in spans) <= 2048


def test_repeated_rows_and_empty_table(spark):
    path = tokenizer_path("word_bpe_49k.json")
    twice = documents(spark, [(1, "a b", None, None, None), (1, "a b", None, None, None), (None, None, None, None, None)])
    assert sorted((r.doc_id or 0, r.length) for r in P.pack_documents(twice, path).collect()) == [(0, 1), (1, 3), (1, 3)]
    assert P.pack_documents(documents(spark, []), path).count() == 0
