"""Versioned tables: each write is a new version, visible once committed.

A version is a Parquet folder ``<root>/v=<n>``; it becomes the table's current
state only when the commit marker ``<root>/_commits/<n>`` exists.  A job
stopped half-way leaves an uncommitted folder that readers ignore, so reruns
never see partial writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotables.sinks import files

COMMITS = "_commits"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(n) for n in files.list_names(spark, f"{root}/{COMMITS}") if n.isdigit())


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    v = latest_version(spark, root)
    return None if v is None else spark.read.parquet(f"{root}/v={v}")


def commit(spark: SparkSession, root: str, df: DataFrame, note: str = "") -> int:
    """Write ``df`` as the next version and commit it; returns the version."""
    v = (latest_version(spark, root) or 0) + 1
    df.write.mode("overwrite").parquet(f"{root}/v={v}", compression="zstd")
    files.write_text(spark, f"{root}/{COMMITS}/{v}", note)
    return v


def read_marker(spark: SparkSession, root: str) -> str | None:
    """Text of the latest commit marker (such as a watermark), or None."""
    v = latest_version(spark, root)
    return None if v is None else files.read_text(spark, f"{root}/{COMMITS}/{v}")


def commit_marker(spark: SparkSession, root: str, text: str) -> int:
    """Commit a marker without data (a watermark), as the next version."""
    v = (latest_version(spark, root) or 0) + 1
    files.write_text(spark, f"{root}/{COMMITS}/{v}", text)
    return v
