"""Contiguous shards of equal size, cut from global prefix sums.

Rows are put in order once, as ranges that are stored.  The total of each stored
range gives the sums before it, so a cut at an equal share of all bytes is known
to lie in one range, and only the few ranges that hold a cut are summed row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotables.llm.common import written

# monotonically_increasing_id() holds the partition above this many bits, the row below.
ROW_BITS = 33


def utf8_bytes(text: Column) -> Column:
    """Bytes of a text in UTF-8; null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def ordered_ranges(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` stored in ascending order, nulls first; ``row`` holds their columns.

    ``range`` and ``place`` (from 0) name each row's position.  Rows that tie are
    told apart by where they were read, so a key that fills half the table is
    still dealt over many ranges.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"key{i}" for i in range(len(order))]
    keyed = rows.select(
        F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"),
        *[c.alias(k) for c, k in zip(order, keys)],
        F.monotonically_increasing_id().alias("read_at"),
    )
    ranged = keyed.repartitionByRange(parts, *keys, "read_at").sortWithinPartitions(*keys, "read_at")
    stored = written(ranged.select("row", F.monotonically_increasing_id().alias("at")), "ordered-ranges")
    return stored.select(
        "row",
        F.shiftright("at", ROW_BITS).alias("range"),
        F.col("at").bitwiseAND(F.lit((1 << ROW_BITS) - 1)).alias("place"),
    )


def shard_rows(rows: DataFrame, size: str, order: list[Column], shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0 in each shard) to ``rows``.

    ``size`` names a column of positive whole numbers.  Shards follow ``order``, and
    a row belongs to the shard in which its middle byte falls, so the size of a
    shard is off the mean by one row at most.  Repeated rows each have a place of
    their own; a table without rows gives none; a row larger than a shard may leave
    a shard empty.  ``row`` holds the columns given, whatever their names.
    """
    ranges = ordered_ranges(rows, order)
    weight = F.col(f"row.`{size}`")
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, however many rows the table has.
    totals = ranges.groupBy("range").agg(F.sum(weight).alias("bytes"), F.count("*").alias("rows"))
    offsets = written(
        totals.select(
            "range",
            "bytes",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
        ),
        "range-offsets",
    )
    targets = offsets.select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(shards))).alias("cut")
    ).withColumn("target", F.expr(f"cut * all_bytes div {shards}"))
    with_cut = targets.filter(f"cut < {shards} AND target >= bytes_before AND target < bytes_before + bytes")
    upto = Window.partitionBy("range", "cut").orderBy("place")
    middles = ranges.select("range", "place", weight.alias("weight")).join(F.broadcast(with_cut), "range").select(
        "cut", "target", "rows_before", (F.col("bytes_before") + F.sum("weight").over(upto) - F.expr("weight div 2")).alias("middle")
    )
    # A cut is the number of rows before it; there is one less than shards.
    cuts = middles.groupBy("cut").agg(F.first("rows_before") + F.count_if(F.col("middle") <= F.col("target")))
    starts = F.array(F.lit(0).cast("long"), *[F.lit(first_row).cast("long") for _, first_row in cuts.collect()])
    placed = ranges.join(F.broadcast(offsets.select("range", "rows_before")), "range").select(
        "row", (F.col("rows_before") + F.col("place")).alias("number")
    )
    passed = F.filter(starts, lambda first_row: first_row <= F.col("number"))
    return placed.select("row", (F.size(passed) - 1).alias("shard"), (F.col("number") - F.array_max(passed)).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document, shards in order of id.

    ``size`` is the text's UTF-8 bytes and one for its end, so null and empty texts
    have size 1.  Documents without an id come first.  To write the texts
    themselves in shards, give whole rows to ``shard_rows``.
    """
    text = docs["text"].cast("string")
    sized = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        (utf8_bytes(text) + 1).alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shard_rows(sized, "size", [sized["doc_id"], sized["text_crc32"]], shards).select("row.*", "shard", "slot")
