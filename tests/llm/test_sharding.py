import random

from pyspark.sql import functions as F

from biotables.llm.sharding import shard_documents, shard_rows
from tests.llm.texts import ODD_TEXTS, documents


def expected(sizes: list[int], shards: int) -> list[int]:
    """The shard of each row in order: where its middle byte falls."""
    total, before, out = sum(sizes), 0, []
    for size in sizes:
        middle = before + size - size // 2
        out.append(sum(middle > cut * total // shards for cut in range(1, shards)))
        before += size
    return out


def test_contiguous_shards_match_running_sums(spark):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["é" * rng.randint(0, 900) for _ in range(400)]
    rng.shuffle(texts)
    docs = documents(spark, texts).repartition(7)
    got = sorted(shard_documents(docs, 5).collect())
    sizes = [len((t or "").encode()) + 1 for t in texts]
    assert [r.size for r in got] == sizes
    assert [r.shard for r in got] == expected(sizes, 5)
    for shard in range(5):
        assert [r.slot for r in got if r.shard == shard] == list(range(sum(r.shard == shard for r in got)))
    totals = [sum(r.size for r in got if r.shard == s) for s in range(5)]
    assert max(totals) - min(totals) <= 2 * max(sizes)


def test_one_id_on_most_rows_is_still_split(spark):
    rows = [(7, "same text", "en", "s", 9)] * 300 + [(None, None, None, None, None), (1, "a", "en", "s", 1)]
    got = shard_documents(documents(spark, rows), 4).groupBy("shard").agg(F.sum("size"), F.max("slot") + 1, F.count("*")).collect()
    assert len(got) == 4 and all(r[2] == r[3] for r in got)
    assert max(r[1] for r in got) - min(r[1] for r in got) <= 20


def test_more_shards_than_rows_clashing_names_and_no_rows(spark):
    rows = spark.createDataFrame([(i, 1 + 50 * (i == 2), "x") for i in range(4)], "shard long, slot long, at string")
    got = shard_rows(rows, "slot", [rows["shard"]], 9).select("row.at", F.col("row.shard").alias("n"), "shard", "slot").collect()
    assert sorted(r.n for r in got) == [0, 1, 2, 3]
    assert [r.shard for r in sorted(got, key=lambda r: r.n)] == expected([1, 1, 51, 1], 9)
    assert shard_documents(documents(spark, []), 3).count() == 0
