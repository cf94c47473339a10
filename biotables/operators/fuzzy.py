"""Exact edit-distance joins through shared deletion variants.

Two strings within Levenshtein distance k share a string obtained from each
by deleting at most k characters.  Both sides are expanded into their deletion
variants and equi-joined on them, then every candidate pair is verified with
the true distance.  Only pairs that share a variant meet, so no block of
unrelated strings is ever paired off, and no candidate is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _drop_one(s: Column) -> Column:
    positions = F.sequence(F.lit(1), F.length(s))
    variants = F.transform(
        positions, lambda i: F.concat(F.substring(s, 1, i - 1), F.substring(s, i + 1, 1 << 30))
    )
    return F.when(F.length(s) > 0, variants).otherwise(F.array().cast("array<string>"))


def deletion_variants(s: Column, k: int) -> Column:
    """Distinct strings made from ``s`` by deleting 0..k characters (k <= 2)."""
    if k not in (0, 1, 2):
        raise ValueError("k must be 0, 1 or 2")
    parts = [F.array(s)]
    if k >= 1:
        one = _drop_one(s)
        parts.append(one)
        if k == 2:
            parts.append(F.flatten(F.transform(one, _drop_one)))
    return F.array_distinct(F.concat(*parts))


def within_distance(
    left: DataFrame,
    left_text: str,
    right: DataFrame,
    right_text: str,
    k: int,
    block: Sequence[tuple[Column, Column]] = (),
) -> DataFrame:
    """Pairs (left row, right row, distance) with distance(left, right) <= k.

    ``left_text`` and ``right_text`` name the columns compared (as given; fold
    case before calling if wanted).  ``block`` adds equality conditions as
    (left expression, right expression) pairs, such as a shared prefix.  Output:
    all left columns, all right columns, and ``distance``.
    """
    # Only right rows that could be within k of some left row take part: they
    # must share a block key and have a length within k of a left row's.
    reach = left.select(
        *[e.alias(f"__pb{i}") for i, (e, _) in enumerate(block)],
        F.explode(
            F.sequence(F.length(F.col(left_text)) - k, F.length(F.col(left_text)) + k)
        ).alias("__plen"),
    ).distinct()
    right = right.join(
        reach,
        [e == reach[f"__pb{i}"] for i, (_, e) in enumerate(block)]
        + [F.length(F.col(right_text)) == reach["__plen"]],
        "left_semi",
    )
    lv = left.select(
        *left.columns,
        *[e.alias(f"__lb{i}") for i, (e, _) in enumerate(block)],
        F.explode(deletion_variants(F.col(left_text), k)).alias("__variant"),
    )
    rv = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in right.columns],
        *[e.alias(f"__rb{i}") for i, (_, e) in enumerate(block)],
        F.explode(deletion_variants(F.col(right_text), k)).alias("__variant"),
    )
    cond = [lv["__variant"] == rv["__variant"]] + [
        lv[f"__lb{i}"] == rv[f"__rb{i}"] for i in range(len(block))
    ]
    # A text has many variants, so neither side is as small as the table it comes from.
    pairs = lv.join(rv.hint("merge"), cond).drop("__variant")
    pairs = pairs.drop(*[f"__lb{i}" for i in range(len(block))]).drop(
        *[f"__rb{i}" for i in range(len(block))]
    )
    pairs = pairs.dropDuplicates()
    dist = F.levenshtein(F.col(left_text), F.col(f"__r_{right_text}"), k)
    out = pairs.withColumn("distance", dist).filter(F.col("distance") >= 0)
    return out.select(
        *left.columns, *[F.col(f"__r_{c}").alias(c) for c in right.columns], "distance"
    )
