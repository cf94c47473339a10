"""Fixity audit: every made-up damage is found, and nothing else."""

import hashlib

from pyspark.sql import functions as F

from biotables.llm import fixity as X
from tests.llm.texts import words


def records(spark, n=300, archives=3):
    rows = [(f"a{i % archives}", i, bytearray(words(i, 20 + i % 90).encode())) for i in range(n)]
    return spark.createDataFrame(rows, "archive string, record_id long, record binary")


def test_damage_is_located(spark):
    original = X.hashed_records(records(spark))
    damaged = original.withColumn("hash", F.when(F.col("record_id").isin(7, 200), F.sha2("hash", 256)).otherwise(F.col("hash")))
    damaged = damaged.filter("record_id <> 31").unionByName(original.filter("record_id = 299").withColumn("offset", F.col("offset") + 99999))
    found = X.audit(original, damaged, range_ids=6, fanout=3).collect()
    assert sorted((r.record_id, r.finding) for r in found) == [(7, "changed"), (31, "missing"), (200, "changed"), (299, "extra")]


def test_intact_records_after_damage_are_no_finding(spark):
    original = records(spark)
    # Made-up damage: one record is lost, one is longer than it was.
    longer = F.when(F.col("record_id") == 4, F.concat("record", F.lit(b"more"))).otherwise(F.col("record"))
    damaged = original.filter("record_id <> 31").withColumn("record", longer)
    found = X.audit(X.hashed_records(original), X.hashed_records(damaged), range_ids=6, fanout=3).collect()
    assert sorted((r.record_id, r.finding) for r in found) == [(4, "changed"), (31, "missing")]


def test_copies_of_an_id_are_matched_by_hash(spark):
    rows = [("a", i, bytearray(t.encode())) for i, t in [(1, "x"), (1, "y"), (1, "z"), (1, "z"), (None, "n"), (-70, "m")]]
    original = X.hashed_records(spark.createDataFrame(rows, "archive string, record_id long, record binary"))
    for lost in ("x", "y", "n", "m"):
        kept = spark.createDataFrame([r for r in rows if r[2] != lost.encode()], "archive string, record_id long, record binary")
        (found,) = X.audit(original, X.hashed_records(kept), range_ids=6, fanout=3).collect()
        assert (found.finding, found.hash) == ("missing", hashlib.sha256(lost.encode()).hexdigest())


def test_offsets_follow_each_other(spark):
    rows = sorted(X.hashed_records(records(spark)).filter("archive = 'a1'").collect(), key=lambda r: r.record_id)
    assert all(a.offset + a.length == b.offset for a, b in zip(rows, rows[1:]))


def test_equal_empty_null_and_repeated(spark):
    odd = spark.createDataFrame([(None, 1, None), (None, 1, None), ("a", None, bytearray(b""))], "archive string, record_id long, record binary")
    hashed = X.hashed_records(odd)
    assert X.audit(hashed, hashed).count() == 0
    assert X.audit(hashed.limit(0), hashed.limit(0)).count() == 0
    assert X.audit(hashed, hashed.limit(0)).count() == 3


def test_warc_record(spark):
    row = spark.range(1).select(X.warc_record(F.lit("http://a.example"), F.lit("<é>"), F.lit(5)).alias("r")).first()
    head, body = bytes(row.r).split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.1\r\n") and b"Content-Length: 4" in head and body == "<é>\r\n\r\n".encode()
