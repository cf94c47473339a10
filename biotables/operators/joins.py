"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; keys appear once, from the
    left side (from the right side for rows only the right side has)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"__r_{c}"]) for c in keys]
    joined = left.join(r, cond, how)
    if how in ("full", "outer", "full_outer", "right", "right_outer"):
        key_cols = [F.coalesce(left[c], r[f"__r_{c}"]).alias(c) for c in keys]
    else:
        key_cols = [left[c] for c in keys]
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    rest_left = [left[c] for c in left.columns if c not in keys]
    rest_right = [r[c] for c in r.columns if not c.startswith("__r_")]
    return joined.select(*key_cols, *rest_left, *rest_right)


def small_side(stored: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """A stored table of narrow rows for a join: broadcast only if it has few rows.

    Beyond ``rows`` (some tens of megabytes) it is joined by a shuffle.
    """
    return F.broadcast(stored) if stored.limit(rows + 1).count() <= rows else stored
