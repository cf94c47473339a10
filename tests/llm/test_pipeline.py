"""The stages together: planted junk goes, clean documents stay."""

import os

import pytest

import corpus_pipeline as P
from tests.llm.texts import documents, words

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")


def test_stages_drop_what_is_planted(spark, out_dir):
    passage, item = words(800, 70), words(801, 40)
    texts = [words(i, 120) for i in range(40)]
    texts += [texts[0], texts[1] + " end"]  # 40, 41: copies
    texts += [f"{words(50, 90)} {passage} {words(51, 60)}", f"{words(52, 90)} {passage} {words(53, 60)}"]  # 42, 43
    texts += [f"{words(54, 90)} {item} {words(55, 60)}", None, ""]  # 44: benchmark passage
    documents(spark, texts).write.parquet(out_dir + "/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(out_dir + "/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(out_dir + "/benchmark.parquet")
    docs = spark.read.parquet(out_dir + "/documents.parquet")
    for name, stage in P.STAGES[:-1]:
        docs = stage(spark, docs, out_dir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {*range(40), 42, 43, 45}
    assert all(left[i] == texts[i] for i in range(40))
    assert passage[20:-20] not in left[42] + left[43] and words(52, 90)[:-20] in left[43]
    packed = P.run(spark, out_dir)
    assert {r.doc_id for r in packed.collect()} == set(left)
