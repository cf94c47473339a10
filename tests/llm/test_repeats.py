"""Repeated strings against a count of all strings of the corpus."""

from collections import Counter

import numpy as np
import pytest

from biotables.llm import repeats as R
from biotables.llm.suffix_array import repeated_starts, suffix_ranks
from tests.llm.texts import ODD_TEXTS, documents, words

LENGTH = 60


def cut_by_definition(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(np.diff(np.concatenate([[0], gone.astype(int)])).clip(0).sum())
        out.append((bytes(np.frombuffer(d, np.uint8)[~gone]), int(gone.sum()), runs))
    return out


def corpus():
    passage, copy = words(500, 40), words(501, 90)
    return [
        *(t for t in ODD_TEXTS if t is None or len(t) < 9000),
        *(f"{words(i, 30)} {passage[i:]} {words(i + 40, 25)}" for i in range(12)),
        copy, copy, copy.replace(" a", " xx"), copy + "!", "é" * 40 + passage[:70] + "ü" * 40,
        "again and again " * 30, "on " * 21, "ab" * 31, *(words(s, 60) for s in range(60, 70)),
    ]


@pytest.mark.parametrize("sorted_bytes", [1 << 20, 2000, 10])
def test_cut_equals_a_count_of_all_strings(spark, monkeypatch, sorted_bytes):
    monkeypatch.setattr(R, "SORTED_BYTES", sorted_bytes)  # several groups, then anchors too large to sort
    rows = R.cut_texts(documents(spark, corpus()), LENGTH).select("doc_id", "kept", "n_removed", "n_spans").collect()
    got = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in rows}
    assert got == dict(enumerate(cut_by_definition(corpus(), LENGTH)))


def test_passages_of_many_short_words_go(spark):
    passage = " ".join("abcdefg"[i * i % 7] + "xyz"[i % 3] for i in range(55))  # 164 bytes
    texts = [f"{words(1, 30)} {passage}\n{words(2, 30)}", f"{words(3, 30)}\t{passage} {words(4, 30)}"]
    texts += [f"{words(5, 30)} {words(6, 30)} {words(7, 30)}", f"{words(8, 30)} {words(6, 30)} {words(9, 30)}", "", None]
    left = {r.doc_id: r.text for r in R.drop_repeats(documents(spark, texts), 250, 51).collect()}
    assert left == {**dict(enumerate(texts)), 0: texts[0].replace(passage, ""), 1: texts[1].replace(passage, "")}


def test_chunks_of_long_texts_meet(monkeypatch):
    text = words(3, 400).encode()
    rolling = R.RollingHash(5000)
    whole = sorted((a, s + i) for a, _, s, n, _ in R.cells(text, LENGTH, rolling) for i in range(n))
    monkeypatch.setattr(R, "CHUNK", 97)
    assert sorted((a, s + i) for a, _, s, n, _ in R.cells(text, LENGTH, rolling) for i in range(n)) == whole
    assert len(whole) == len(text) - LENGTH + 1


def test_suffix_order_equals_sorting():
    rng = np.random.default_rng(5)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 5), rng.integers(1, 50)).astype(np.uint8)
        data = text.tobytes()
        ranks = suffix_ranks(text.astype(np.int64) + 1, 1000)
        assert np.argsort(ranks).tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        starts = np.arange(len(data) - 3) if len(data) > 3 else np.arange(0)
        if len(starts):
            seen = Counter(data[i : i + 4] for i in starts)
            assert repeated_starts(text, starts, 4, rows=7).tolist() == [i for i in starts if seen[data[i : i + 4]] > 1]


def test_rows_keep_their_columns(spark):
    passage = words(9, 80)
    rows = [(1, f"é{passage}", None, None, 9), (None, passage, "x", "y", 2), (3, "short", "x", "y", 77), (3, None, "x", "y", None)]
    docs = documents(spark, rows).selectExpr("*", "'z' AS kept", "5 AS id")
    left = R.drop_repeats(docs, LENGTH)
    assert left.schema.simpleString() == docs.schema.simpleString()
    assert sorted(((r.doc_id or 0, r.text, r.n_chars) for r in left.collect()), key=str) == [(0, "", 0), (1, "é", 1), (3, "short", 77), (3, None, None)]
    assert R.drop_repeats(docs.limit(0), LENGTH).count() == 0
