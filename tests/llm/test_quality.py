"""Quality classifier: accuracy on documents whose labels it never saw."""

import random

from biotables.llm import quality as Q
from tests.llm.texts import ODD_TEXTS, documents, words

LABELS = "doc_id long, quality int, toxic int"
RUDE = ["zork", "blarg", "frump"]  # made-up insults


def corpus(n=600):
    rng, texts, truth = random.Random(1), [], []
    for i in range(n):
        text, kind = words(i, 80), i % 5
        if kind == 3:
            text = text.replace(" ", "$$ ##")
        if kind == 4:
            text = f"{text} {rng.choice(RUDE)} {words(i + n, 20)} {rng.choice(RUDE)}"
        texts.append(text)
        truth.append((int(kind != 3), int(kind == 4)))
    return texts, truth


def test_held_out_accuracy(spark):
    texts, truth = corpus()
    labels = spark.createDataFrame([(i, *truth[i]) for i in range(0, 600, 2)], LABELS)
    rows = Q.scored_rows(documents(spark, texts), labels).collect()
    wrong = [r.doc_id for r in rows if r.doc_id % 2 and r.keep != (truth[r.doc_id] == (1, 0))]
    assert len(rows) == 600 and len(wrong) <= 6


def test_odd_rows(spark):
    texts, truth = corpus(100)
    docs = documents(spark, texts + ODD_TEXTS).selectExpr("*", "'a' AS keep", "1 AS score")
    extra = spark.createDataFrame([(None, "x", None, None, None), (0, texts[0], None, None, None)], "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", "'a' AS keep", "1 AS score")
    labels = spark.createDataFrame([(i, *t) for i, t in enumerate(truth)] + [(3, None, None), (3, 0, 0)], LABELS)
    kept = Q.drop_rejected(docs.unionByName(extra), labels)
    assert kept.columns == docs.columns and 0 < kept.count() < 112


def test_without_labels_all_is_kept(spark):
    docs = documents(spark, ODD_TEXTS)
    assert Q.drop_rejected(docs, spark.createDataFrame([], LABELS)).count() == len(ODD_TEXTS)
    assert Q.drop_rejected(docs.limit(0), spark.createDataFrame([(1, 1, 0)], LABELS)).count() == 0
