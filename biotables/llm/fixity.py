"""Fixity audit of web archives with Merkle trees.

Every record of an archive is hashed, ordered by its id.  The hashes of a range
of ids give the hash of that range, neighbouring ranges give the hash of the
range above, up to one root for each archive.  Ids stay when a record before
them is lost or changes its length; offsets do not.  To compare two replicas
only their roots are joined first; below, only the children of ranges that
differ are looked at, down to the records that are damaged, missing or extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotables.llm.common import written

RANGE_IDS = 64
FANOUT = 16


def warc_record(url: Column, body: Column, record_id: Column) -> Column:
    """A page as the bytes of a WARC response record; nulls count as empty."""
    body = F.coalesce(body, F.lit("")).cast("binary")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: "),
        F.coalesce(record_id.cast("string"), F.lit("")),
        F.lit("\r\nWARC-Target-URI: "),
        F.coalesce(url, F.lit("")),
        F.lit("\r\nContent-Length: "),
        F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body, F.lit("\r\n\r\n").cast("binary"))


def hashed_records(records: DataFrame) -> DataFrame:
    """(archive, record_id, offset, length, hash) of records in archive order.

    ``records`` has ``archive``, ``record_id`` (a whole number, the order in the
    archive) and the bytes ``record``.  Only hashes and lengths are shuffled.  Records that
    repeat an id follow each other; a null record is an empty one.
    """
    record = F.coalesce("record", F.lit(bytearray()))
    hashes = records.select(
        F.coalesce("archive", F.lit("")).alias("archive"),
        "record_id",
        F.octet_length(record).cast("long").alias("length"),
        F.sha2(record, 256).alias("hash"),
    )
    before = Window.partitionBy("archive").orderBy("record_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0))
    return hashes.select("archive", "record_id", offset.alias("offset"), "length", "hash")


def _node(children: DataFrame, node: Column, order: str) -> DataFrame:
    """Hash of each node from the hashes of its children, in their order."""
    ordered = F.sort_array(F.collect_list(F.struct(order, "hash")))
    return (
        children.groupBy("archive", node.alias("node"))
        .agg(ordered.alias("parts"))
        .select("archive", "node", F.sha2(F.to_json("parts"), 256).alias("hash"))
    )


def _id_range(ids: int) -> Column:
    """Number of the range of ``ids`` ids that a record is in; null ids are in range 0."""
    return F.expr(f"coalesce(record_id, 0) div {ids}")


def tree_levels(leaves: DataFrame, levels: int, range_ids: int, fanout: int) -> list[DataFrame]:
    """Node hashes (archive, node, hash) from the id ranges up to the roots."""
    tree = [_node(leaves, _id_range(range_ids), "record_id")]
    for _ in range(levels):
        tree.append(_node(tree[-1], F.expr(f"node div {fanout}"), "node"))
    return tree


def _differing(ours: DataFrame, theirs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of two hash tables that differ or are on one side only."""
    a = ours.select(*keys, F.col("hash").alias("hash"))
    b = theirs.select(*keys, F.col("hash").alias("other_hash"))
    return a.join(b, keys, "full_outer").filter(~F.col("hash").eqNullSafe(F.col("other_hash")))


def _unmatched(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Records of two tables, with ``is_ours``, that have no equal on the other side.

    An id that occurs several times is matched copy by copy.
    """
    rows = ours.withColumn("is_ours", F.lit(True)).unionByName(theirs.withColumn("is_ours", F.lit(False)))
    same = Window.partitionBy("archive", "record_id", "hash")
    copy = F.row_number().over(Window.partitionBy("archive", "record_id", "hash", "is_ours").orderBy("offset"))
    in_ours, in_theirs = (F.count(F.when(side, 1)).over(same) for side in (F.col("is_ours"), ~F.col("is_ours")))
    counted = rows.select("*", copy.alias("copy"), F.least(in_ours, in_theirs).alias("matched"))
    return counted.filter("copy > matched").drop("copy", "matched")


def audit(
    replica: DataFrame, other: DataFrame, range_ids: int = RANGE_IDS, fanout: int = FANOUT
) -> DataFrame:
    """Locate every record in which two replicas differ.

    Both sides are tables of ``hashed_records``.  Returns (archive, record_id,
    offset, length, hash, other_hash, finding); the finding is ``changed``,
    ``missing`` (only in ``replica``) or ``extra`` (only in ``other``).  Offset
    and length are those in ``replica``, for extra records those in ``other``.
    Intact records that only lie at another offset are no finding.  Equal
    replicas and two empty ones give no rows.
    """
    sides = [written(s, "fixity-records") for s in (replica, other)]
    ends = [s.agg(F.max(F.abs(_id_range(range_ids)))).first()[0] or 0 for s in sides]
    levels, top = 0, max(ends)
    while top:
        levels, top = levels + 1, top // fanout
    trees = [tree_levels(s, levels, range_ids, fanout) for s in sides]
    suspects = None
    for ours, theirs in zip(*(reversed(t) for t in trees)):
        if suspects is not None:
            parent = F.expr(f"node div {fanout}")
            ours, theirs = (
                t.withColumn("parent", parent).join(suspects, ["archive", "parent"], "left_semi")
                for t in (ours, theirs)
            )
        suspects = _differing(ours, theirs, ["archive", "node"]).select("archive", F.col("node").alias("parent"))
    suspects = written(suspects, "fixity-ranges")
    a, b = (
        s.withColumn("parent", _id_range(range_ids)).join(suspects, ["archive", "parent"], "left_semi").drop("parent")
        for s in sides
    )
    # What is left of an id on both sides is a changed record.
    place = F.row_number().over(Window.partitionBy("archive", "record_id", "is_ours").orderBy("offset"))
    record = F.struct("offset", "length", "hash")
    found = (
        _unmatched(a, b)
        .withColumn("place", place)
        .groupBy("archive", "record_id", "place")
        .agg(
            F.max(F.when(F.col("is_ours"), record)).alias("ours"),
            F.max(F.when(~F.col("is_ours"), record)).alias("theirs"),
        )
    )
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "extra").otherwise("changed")
    return found.select(
        "archive",
        "record_id",
        F.coalesce("ours.offset", "theirs.offset").alias("offset"),
        F.coalesce("ours.length", "theirs.length").alias("length"),
        F.col("ours.hash").alias("hash"),
        F.col("theirs.hash").alias("other_hash"),
        finding.alias("finding"),
    )
