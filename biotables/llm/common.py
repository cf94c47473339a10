"""Shared helpers of the corpus operators: rows, words, and written tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.operators.joins import small_side
from biotables.session import scratch_path, ship_package

# The six ASCII white-space characters; words are what lies between them.
WHITE_SPACE = "[\\x20\\x09-\\x0D]+"


def doc_text(docs: DataFrame) -> Column:
    """The text column of ``docs`` with null read as the empty text."""
    return F.coalesce(docs["text"].cast("string"), F.lit(""))


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only (doc_id, text): other columns, whatever their names, stay out."""
    ship_package(docs.sparkSession)
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), doc_text(docs).alias("text"))


def packed_rows(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as one struct ``row``, beside ``doc_id`` and ``text``.

    Columns an operator adds then never meet a column of ``docs`` that has the
    same name; ``select("row.*")`` gives the original rows back.
    """
    return docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        docs["doc_id"].cast("long").alias("doc_id"),
        doc_text(docs).alias("text"),
    )


def written(df: DataFrame, label: str, codec: str = "zstd") -> DataFrame:
    """Write ``df`` once to the shared folder and return a scan of what was written.

    Unlike a cached table it outlives the executors that computed it.
    """
    spark: SparkSession = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", codec).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def hash_sample(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """At most ``rows`` rows of ``df``, chosen by the hash ``key``.

    ``total`` is about the number of rows.  Most rows are left out in the scan, so
    the last sort meets a few times ``rows``, however large the table is.
    """
    kept = min(1.0, 4 * rows / max(total, 1))
    return df.filter(F.pmod(key, F.lit(1 << 30)) < int(kept * (1 << 30)) + 1).orderBy(key).limit(rows)


def lower_words(text: str) -> list[bytes]:
    """Words of a text, A-Z in lower case, as UTF-8 bytes.

    ``bytes.split`` cuts at exactly the six ASCII white-space characters and
    ``bytes.lower`` touches only A-Z.
    """
    return text.encode("utf-8", "replace").lower().split()


__all__ = [
    "WHITE_SPACE",
    "doc_text",
    "hash_sample",
    "id_and_text",
    "lower_words",
    "packed_rows",
    "small_side",
    "written",
]
