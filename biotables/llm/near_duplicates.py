"""Near duplicates by SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints that differ in at most ``d`` bits have a common point that
lies within ``d/2`` bits of both.  So every fingerprint emits all values within
half the distance, equal values meet in one group, and a group links its
members to one of them.  A group holds only distinct fingerprints around one
value, so its size is bounded by the size of the ball, however many documents
repeat a text.

Most fingerprints of a corpus have no neighbour at all.  Before the balls are
built, a lossless sieve drops those that cannot have one: cut into ``2d``
blocks, two fingerprints within ``d`` bits agree in at least ``d`` whole blocks.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotables.llm.common import id_and_text, lower_words, packed_rows, small_side, written
from biotables.operators.graph import connected_components

SEED = 42
BITS = 64


def simhash(text: str, shingle: int) -> int:
    """Signed 64-bit fingerprint: a bit is set if over half the shingles set it.

    Texts shorter than a shingle count as one shingle; without words it is 0.
    """
    words = lower_words(text)
    if not words:
        return 0
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    if len(words) <= shingle:
        grams = [b" ".join(words)]
    else:
        grams = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
    hashes = np.fromiter(map(digest, grams), dtype=np.uint64)
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprint_column(text: Column, shingle: int) -> Column:
    """Fingerprint of a text column, computed in Arrow batches."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), shingle) for t in texts), pa.int64())

    return fingerprint(text)


def _constants(values: list[int]) -> Column:
    """A constant array of longs, folded once when the query is planned."""
    signed = (v - (1 << BITS) if v >= 1 << (BITS - 1) else v for v in values)
    return F.split(F.lit(",".join(map(str, signed))), ",").cast("array<bigint>")


def _ball(radius: int) -> list[int]:
    """Masks of every set of at most ``radius`` bits, fewest bits first."""
    return [
        sum(1 << b for b in bits)
        for size in range(radius + 1)
        for bits in combinations(range(BITS), size)
    ]


def _block_masks(max_bits: int, turn: int) -> list[int]:
    """Masks that keep ``max_bits`` of ``2 * max_bits`` blocks, turned by some bits."""
    edges = [round(i * BITS / (2 * max_bits)) for i in range(2 * max_bits + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = (sum(chosen) for chosen in combinations(blocks, max_bits))
    return [(m << turn | m >> (BITS - turn)) & ((1 << BITS) - 1) for m in masks]


def possible_neighbours(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Distinct fingerprints that share whole blocks with another one.

    Drops only fingerprints that are provably alone within ``max_bits``.  A
    second pass with other blocks drops most that shared blocks by chance.
    """
    left = fingerprints.select("fingerprint")
    for turn in (0, BITS // (4 * max_bits)):
        keys = left.select(
            "fingerprint", F.explode(_constants(_block_masks(max_bits, turn))).alias("mask")
        ).select("fingerprint", F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask")), "mask").alias("key"))
        # Fingerprints are distinct, so a key that occurs twice has two of them.
        shared = written(keys.groupBy("key").count().filter("count > 1").select("key"), "shared-blocks")
        left = written(
            keys.join(small_side(shared), "key", "left_semi").select("fingerprint").distinct(),
            "possible-neighbours",
        )
    return left


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``max_bits``.

    ``fingerprints`` holds distinct values.  Each group of colliding variants is
    linked as a star, so links grow with the fingerprints, not with the pairs.
    For an odd distance one side of a pair may lie half a bit further out; the
    centre of a star is then a member of the nearer kind.
    """
    if max_bits < 1:
        return fingerprints.select(F.col("fingerprint").alias("src"), F.col("fingerprint").alias("dst")).limit(0)
    near = max_bits // 2
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    variants = (
        possible_neighbours(fingerprints, max_bits)
        .repartition(parts)  # few rows that become many
        .select("fingerprint", F.explode(_constants(_ball(max_bits - near))).alias("mask"))
        .select(
            F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"),
            "fingerprint",
            (F.bit_count("mask") <= near).alias("near"),
        )
    )
    groups = variants.groupBy("variant").agg(
        F.collect_list("fingerprint").alias("members"),
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("src"),
    )
    links = (
        groups.filter((F.size("members") > 1) & F.col("src").isNotNull())
        .select("src", F.explode("members").alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
        .filter(F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits)
    )
    for _ in range(3):
        links = _towards_smallest(links)
    return links


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Fewer links with the same components: everything that a fingerprint is linked
    to is linked to the smallest of them instead."""
    smallest = F.min("src").over(Window.partitionBy("dst")).alias("smallest")
    return (
        links.select("src", "dst", smallest)
        .select(F.col("smallest").alias("src"), F.explode(F.array("src", "dst")).alias("dst"))
        .filter(F.col("src") != F.col("dst"))
        .distinct()
    )


def components_of(prints: DataFrame, max_bits: int) -> DataFrame:
    """(fingerprint, component_id, leads) for a stored table of (doc_id, fingerprint).

    ``component_id`` is the smallest document id reachable over links; documents
    with equal fingerprints are linked.  One fingerprint of each component
    ``leads``: the smallest of those that the document ``component_id`` has there.
    """
    first = written(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints"
    )
    links = written(fingerprint_links(first, max_bits), "fingerprint-links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("node", "fingerprint")
    linked = groups.join(first, "fingerprint")
    lead = F.min(F.when(F.col("first_id").isNotNull(), F.struct("first_id", "fingerprint")))
    smallest = linked.groupBy("component").agg(lead.alias("lead"))
    named = linked.join(smallest, "component").select(
        "fingerprint",
        F.col("lead.first_id").alias("component_id"),
        (F.col("fingerprint") == F.col("lead.fingerprint")).alias("leads"),
    )
    return first.join(named, "fingerprint", "left").select(
        "fingerprint",
        F.coalesce("component_id", "first_id").alias("component_id"),
        F.coalesce("leads", F.lit(True)).alias("leads"),
    )


def near_duplicate_components(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), one row per row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits.  Null and empty texts have the
    fingerprint zero and are linked like any other; repeated rows stay and
    share a component; rows without an id take part, but never name a component.
    """
    source = id_and_text(docs)
    prints = written(
        source.select("doc_id", fingerprint_column(source["text"], shingle).alias("fingerprint")),
        "simhash",
    )
    return prints.join(components_of(prints, max_bits), "fingerprint").select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each group the smallest id stays.

    One row of each group stays, also where groups share an id because different
    texts have it.  Rows without an id come last, so they stay only where no row of
    their group has one.
    """
    named = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id")
    source = id_and_text(docs)
    prints = written(
        source.select(
            named,
            F.xxhash64("text").alias("text_hash"),
            fingerprint_column(source["text"], shingle).alias("fingerprint"),
        ),
        "simhash",
    )
    leading = components_of(prints, max_bits).filter("leads").select("fingerprint", F.col("component_id").alias("doc_id"))
    kept = (
        prints.join(leading, ["fingerprint", "doc_id"])
        .groupBy("fingerprint", "doc_id")
        .agg(F.min("text_hash").alias("text_hash"))
        .select("doc_id", "text_hash")
    )
    rows = packed_rows(docs).select("row", named, F.xxhash64("text").alias("text_hash"))
    return rows.join(kept, ["doc_id", "text_hash"], "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
