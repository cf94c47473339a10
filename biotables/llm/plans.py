"""Jobs over the documents table: each reads a folder's tables and returns a result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.llm import (
    decontamination,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    token_store,
)
from biotables.llm.tokens import tokenizer_path
from biotables.session import read_table, scratch_path


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 2048 ids."""
    docs = read_table(spark, base_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return near_duplicates.near_duplicate_components(read_table(spark, base_dir, "documents"))


def stored_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token spans and checksums of every document, written to a store and read back."""
    docs = read_table(spark, base_dir, "documents")
    store = token_store.write_store(docs, scratch_path(spark, "token-store"), tokenizer_path("byte_bpe_50k.json"))
    return token_store.read_store(spark, store)


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items found."""
    return decontamination.overlaps(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")
    )


def text_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a hidden Markov language model."""
    return language_model.score_texts(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both views' scores, the joint score and the decision for every document."""
    docs, labels = (read_table(spark, base_dir, t) for t in ("documents", "labels"))
    return quality.scored_rows(docs, labels).drop("row")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document once all repeated 400-byte strings are cut."""
    cut = repeats.cut_texts(read_table(spark, base_dir, "documents"))
    return cut.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and place in it of every document; shards are equal in bytes."""
    return sharding.shard_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),  # more shards would move all cuts
    )
