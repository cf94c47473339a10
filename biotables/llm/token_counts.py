"""Token counts by source, language and tokenizer version, kept current by changes.

A change is a document with a sign: +1 as it is now, -1 as it was before.  An
insert is one row, a delete one row, a revision both.  Each batch of changes is
reduced to signed sums and stored under its own name; the totals are the sums
over all batches, so nothing is ever counted anew.  Committing a batch again,
after a failure or by mistake, replaces what it wrote and changes no total.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biotables.llm.common import doc_text
from biotables.llm.tokens import encoder, read_definition
from biotables.session import ship_package

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long"
BATCH = re.compile(r"[A-Za-z0-9_.-]+")


def count_tokens(changes: DataFrame, tokenizers: dict[str, str]) -> DataFrame:
    """Replace the text of signed changes by its number of tokens.

    ``changes`` has source, lang, tokenizer, sign and text; ``tokenizers`` maps
    each tokenizer version to the path of its file.  Null texts have no tokens, and
    neither have changes whose version is null or has no file: only their documents
    are counted, until a later change recounts them.
    """
    ship_package(changes.sparkSession)
    definitions = {name: read_definition(path) for name, path in tokenizers.items()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            versions, texts = batch["tokenizer"].to_pylist(), batch["text"]
            counts = [0] * len(texts)
            for version in set(versions) & definitions.keys():
                ids_of = encoder(definitions[version])
                for i, v in enumerate(versions):
                    if v == version:
                        counts[i] = len(ids_of(texts[i].as_py())) // 4
            kept = batch.select(["source", "lang", "tokenizer", "sign"])
            yield pa.record_batch([*kept.columns, pa.array(counts, pa.int64())], names=[*kept.schema.names, "tokens"])

    rows = changes.select(*KEYS, changes["sign"].cast("int").alias("sign"), doc_text(changes).alias("text"))
    return rows.mapInArrow(count, "source string, lang string, tokenizer string, sign int, tokens long")


def commit(counted: DataFrame, path: str, batch: str) -> None:
    """Store the signed sums of one batch; an equal batch name replaces them."""
    if not BATCH.fullmatch(batch):
        raise ValueError(f"not a batch name: {batch!r}")
    counted.groupBy(*KEYS).agg(
        F.sum("sign").cast("long").alias("documents"),
        F.sum(F.col("sign") * F.col("tokens")).cast("long").alias("tokens"),
    ).coalesce(1).write.mode("overwrite").parquet(f"{path}/batch={batch}")


def totals(spark: SparkSession, path: str) -> DataFrame:
    """Current documents and tokens of each group that still has documents."""
    return (
        spark.read.schema(TOTALS + ", batch string").parquet(path)
        .groupBy(*KEYS)
        .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        .filter("documents <> 0 OR tokens <> 0")
    )
