"""Prepare a table of documents for training, in stages.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps; the
last one returns packed training sequences.  ``run`` writes the result of each
stage to the shared folder and reads it back for the next one, so a lost
executor never costs more than the stage that is running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biotables.llm import decontamination, near_duplicates, packing, quality, repeats
from biotables.llm.common import written
from biotables.llm.tokens import tokenizer_path
from biotables.session import read_table

# A repeated passage is cut if it has this many bytes, or over 50 words in fewer bytes.
REPEATED_BYTES = 250
REPEATED_WORDS = 51


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects as junk or toxic."""
    return quality.drop_rejected(docs, read_table(spark, base_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, shingle=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that occur more than once in the corpus."""
    return repeats.drop_repeats(docs, REPEATED_BYTES, REPEATED_WORDS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the tokens of all remaining documents into training sequences."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; return the packed sequences."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name)
    return docs
