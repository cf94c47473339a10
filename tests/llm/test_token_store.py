"""Token store: an exact round trip through the written files."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from biotables.llm import token_store as S
from biotables.llm.tokens import tokenizer_path
from tests.llm.texts import ODD_TEXTS, SPECIAL, documents, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_round_trip(spark, out_dir):
    texts = [*ODD_TEXTS, "a  b\n c ", "<|endoftext|> it's", *SPECIAL, *(words(s, 40) for s in range(200))]
    path = tokenizer_path("byte_bpe_50k.json")
    store = S.write_store(documents(spark, texts, first_id=10), out_dir + "/store", path)
    rows = sorted(S.read_store(spark, store).collect())
    plain = Tokenizer.from_file(path)
    start = 0
    for i, (text, row) in enumerate(zip(texts, rows, strict=True), start=10):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert tuple(row) == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert S.read_dictionary(spark, store)[1]
    assert S.read_document(spark, store, 14) == [*plain.encode("One two three", add_special_tokens=False).ids, 0]
    assert S.read_document(spark, store, 5000) is None


def test_empty_repeated_and_null_rows(spark, out_dir):
    path = tokenizer_path("byte_bpe_50k.json")
    assert S.read_store(spark, S.write_store(documents(spark, []), out_dir + "/a", path)).count() == 0
    rows = [(2, "x", None, None, None), (2, "x", None, None, None), (None, None, None, None, None)]
    store = S.write_store(documents(spark, rows), out_dir + "/b", path)
    assert sorted((r.doc_id or 0, r.start, r.n_tokens) for r in S.read_store(spark, store).collect()) == [(0, 0, 1), (2, 1, 2), (2, 3, 2)]
