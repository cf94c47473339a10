"""Fingerprints: equal for equal texts, near for like texts."""

from biotables.llm import fingerprints as G
from tests.llm.texts import ODD_TEXTS, documents, words


def test_counts_equal_a_plain_loop():
    assert G.triplet_counts(b"ab").sum() == 0
    data = words(1, 300).encode()
    counts = G.triplet_counts(data)
    assert counts.sum() == len(data) - 2
    assert (counts == sum(G.triplet_counts(data[i : i + 3]) for i in range(len(data) - 2))).all()


def test_long_texts_are_counted_whole(monkeypatch):
    data = words(2, 500).encode()
    whole = G.triplet_counts(data)
    monkeypatch.setattr(G, "CHUNK", 100)
    assert (G.triplet_counts(data) == whole).all()


def test_like_texts_are_near(spark):
    base = words(1, 400)
    texts = [*ODD_TEXTS, base, base, base.replace(" a", " the a", 3), words(2, 400)]
    prints = {r.doc_id: r.fingerprint for r in G.fingerprint_documents(documents(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert prints[n] == prints[n + 1] and prints[0] == prints[1]
    assert len({len(p) for p in prints.values()}) == 1
    pairs = spark.createDataFrame([(prints[n], prints[i]) for i in (n + 1, n + 2, n + 3)], "a string, b string")
    same, near, far = (r[0] for r in pairs.select(G.likeness(pairs.a, pairs.b)).collect())
    assert same == 1 and 1 > near > far > 0
    assert G.fingerprint_documents(documents(spark, [])).count() == 0
