"""Token counts by changes against counting the current documents anew."""

import os
from collections import Counter

import pytest
from tokenizers import Tokenizer

from biotables.llm import token_counts as C
from biotables.llm.tokens import tokenizer_path

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
CHANGES = "source string, lang string, tokenizer string, sign int, text string"


def test_totals_follow_changes(spark, out_dir):
    files = {"a": tokenizer_path("byte_bpe_50k.json"), "b": tokenizer_path("word_bpe_49k.json")}
    batches = {
        "1": [("s", "en", "a", 1, "one two"), ("s", "en", "a", 1, None), ("t", None, "a", 1, "three"), ("t", None, "a", 1, "three")],
        "2": [("s", "en", "a", -1, "one two"), ("s", "en", "a", 1, "one two and more"), ("t", None, "a", -1, "three")],
        "3": [("t", None, "a", -1, "three"), ("t", None, "b", 1, "three")],
        "4": [],
    }
    want = Counter()
    for name in ("1", "2", "2", "3", "4", "1"):  # some batches are committed again
        frame = spark.createDataFrame(batches[name], CHANGES)
        C.commit(C.count_tokens(frame, files), out_dir + "/counts", name)
    for rows in batches.values():
        for source, lang, version, sign, text in rows:
            ids = Tokenizer.from_file(files[version]).encode(text or "", add_special_tokens=False).ids
            want[source, lang, version, "docs"] += sign
            want[source, lang, version, "tokens"] += sign * len(ids)
    got = {}
    for r in C.totals(spark, out_dir + "/counts").collect():
        got[r.source, r.lang, r.tokenizer, "docs"], got[r.source, r.lang, r.tokenizer, "tokens"] = r.documents, r.tokens
    assert got == {k: v for k, v in want.items() if v}


def test_unknown_versions_have_documents_but_no_tokens(spark, out_dir):
    rows = [("s", "en", None, 1, "one two"), ("s", "en", "old", 1, "one"), (None, None, "a", None, "one"), ("s", "en", "a", 1, "one")]
    C.commit(C.count_tokens(spark.createDataFrame(rows, CHANGES), {"a": tokenizer_path("byte_bpe_50k.json")}), out_dir + "/counts", "1")
    got = {(r.source, r.tokenizer): (r.documents, r.tokens) for r in C.totals(spark, out_dir + "/counts").collect()}
    assert got == {("s", None): (1, 0), ("s", "old"): (1, 0), ("s", "a"): (1, 1)}


def test_batch_names_are_checked(spark, out_dir):
    with pytest.raises(ValueError):
        C.commit(spark.createDataFrame([], CHANGES), out_dir, "../x")
