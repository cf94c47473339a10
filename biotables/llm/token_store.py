"""A store of token ids with single-document access and a shared dictionary.

Documents are kept in ascending id order, in blocks.  A block holds the
compressed ids of its documents one behind the other, the offset of each, and
the hash of the zstandard dictionary that all of them were compressed with, so
that one short document can be read without its neighbours.  Blocks are rows of
a Parquet table; the dictionary lies beside them as a table of one row.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biotables.llm.common import doc_text, hash_sample, id_and_text
from biotables.llm.tokens import encoder, read_definition
from biotables.session import ship_package

END_ID = 0
BLOCK_BYTES = 1 << 20
BLOCK_DOCS = 4096
# The dictionary is fitted on a bounded sample: so many short documents, so long at most.
SAMPLE_DOCS = 1000
SAMPLE_CHARS = 4000
DICTIONARY_BYTES = 64 * 1024

BLOCKS = (
    "part int, block int, first_token long, n_tokens long, dictionary_hash string, "
    "doc_ids array<long>, offsets array<long>, payload binary"
)
TOKENS = "doc_id long, part int, start long, n_tokens long, ids_crc32 long"


def _packed_ids(ids: bytes) -> bytes:
    """Serialized ids: 16 bits each where all fit, as a leading byte tells."""
    wide = np.frombuffer(ids, "<u4")
    return b"\x02" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\x04" + ids


def _unpacked_ids(data: bytes) -> bytes:
    return np.frombuffer(data, "<u2", offset=1).astype("<u4").tobytes() if data[0] == 2 else data[1:]


def train_dictionary(docs: DataFrame, definition: str) -> bytes:
    """Dictionary for short documents; empty where the sample is too small for one."""
    short = docs.select(doc_text(docs).alias("text")).filter(F.length("text").between(1, SAMPLE_CHARS))
    sample = hash_sample(short, F.xxhash64("text"), SAMPLE_DOCS, docs.count()).collect()
    ids_of = encoder(definition)
    ids = [_packed_ids(ids_of(r.text) + END_ID.to_bytes(4, "little")) for r in sample]
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, ids)) // 8), ids).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


@dataclass
class TokenStore:
    """Paths of a written store."""

    blocks: str
    dictionary: str


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = END_ID) -> TokenStore:
    """Tokenize all documents and write them in ascending id order.

    Null and empty texts are a single end id; rows without an id come first;
    rows that repeat an id lie side by side.
    """
    spark = docs.sparkSession
    definition = read_definition(tokenizer_file)
    dictionary = train_dictionary(docs, definition)
    digest = hashlib.sha256(dictionary).hexdigest()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(definition), end_id.to_bytes(4, "little")
        compress = zstandard.ZstdCompressor(
            level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        ).compress
        part, block, first, tokens = TaskContext.get().partitionId(), 0, 0, 0
        doc_ids, offsets, payload = [], [0], bytearray()

        def row() -> pa.RecordBatch:
            values = (part, block, first, tokens, digest, doc_ids, offsets, bytes(payload))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text.as_py()) + end
                doc_ids.append(doc_id.as_py())
                payload += compress(_packed_ids(ids))
                offsets.append(len(payload))
                tokens += len(ids) // 4
                if len(payload) >= BLOCK_BYTES or len(doc_ids) >= BLOCK_DOCS:
                    yield row()
                    block, first, tokens = block + 1, first + tokens, 0
                    doc_ids, offsets, payload = [], [0], bytearray()
        if doc_ids:
            yield row()

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = id_and_text(docs).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    store = TokenStore(f"{path}/blocks", f"{path}/dictionary")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "uncompressed").parquet(store.blocks)
    spark.createDataFrame([(digest, bytearray(dictionary))], "hash string, dictionary binary").write.parquet(store.dictionary)
    return store


def read_dictionary(spark: SparkSession, store: TokenStore) -> tuple[str, bytes]:
    row = spark.read.parquet(store.dictionary).first()
    return row["hash"], bytes(row["dictionary"])


def decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    )


def read_document(spark: SparkSession, store: TokenStore, doc_id: int) -> list[int] | None:
    """Ids of one document: only its own bytes are taken from its block."""
    position = F.array_position("doc_ids", F.lit(doc_id).cast("long")).cast("int")
    found = (
        spark.read.parquet(store.blocks)
        .select("offsets", "payload", position.alias("i"))
        .filter("i > 0")
        .selectExpr("substring(payload, int(offsets[i - 1]) + 1, int(offsets[i] - offsets[i - 1])) AS ids")
        .first()
    )
    if found is None:
        return None
    data = decompressor(read_dictionary(spark, store)[1]).decompress(bytes(found["ids"]))
    return np.frombuffer(_unpacked_ids(data), "<u4").tolist()


def read_store(spark: SparkSession, store: TokenStore) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read from the blocks.

    ``start`` counts the ids of all documents before it.
    """
    ship_package(spark)
    digest, dictionary = read_dictionary(spark, store)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompress = decompressor(dictionary).decompress
        for batch in batches:
            for block in batch.to_pylist():
                if block["dictionary_hash"] != digest:
                    raise ValueError("block and dictionary do not belong together")
                rows, start, offsets = [], block["first_token"], block["offsets"]
                for doc_id, a, b in zip(block["doc_ids"], offsets, offsets[1:]):
                    ids = _unpacked_ids(decompress(block["payload"][a:b]))
                    rows.append((doc_id, block["part"], start, len(ids) // 4, zlib.crc32(ids)))
                    start += len(ids) // 4
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                    names=["doc_id", "part", "start", "n_tokens", "ids_crc32"],
                )

    blocks = spark.read.schema(BLOCKS).parquet(store.blocks)
    # One row per written part, however many documents there are.
    before = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    )
    return (
        blocks.mapInArrow(documents, TOKENS)
        .join(F.broadcast(before), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )
