"""Document fingerprints by bucket quartiles of hashed byte triplets.

Every run of three bytes adds one to a bucket.  The digest keeps, for each
bucket, between which quartiles of all buckets its count lies, and the length
on a log scale.  Small edits move few buckets, so digests of like texts differ
little, and any two can be compared without their texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biotables.llm.common import id_and_text

BUCKETS = 512
LENGTH_STEPS = 8  # per doubling of the length
LENGTH_MOST = 64  # a larger difference in length counts no more than this
CHUNK = 1 << 20


def triplet_counts(data: bytes) -> np.ndarray:
    """How many of a text's byte triplets fall into each bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(data) - 2, CHUNK):
        b = np.frombuffer(data[at : at + CHUNK + 2], np.uint8).astype(np.uint32)
        mixed = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> 15
        mixed *= np.uint32(0x85EBCA6B)
        counts += np.bincount(mixed >> 16 & (BUCKETS - 1), minlength=BUCKETS)
    return counts


def digest(text: str) -> str:
    """Hexadecimal digest: one byte of length, then two bits for each bucket."""
    data = text.encode("utf-8", "replace")
    counts = triplet_counts(data)
    ranked = np.sort(counts)
    level = sum((counts > ranked[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3))
    packed = np.packbits(np.stack([level >> 1, level & 1], axis=1))
    length = min(255, round(LENGTH_STEPS * math.log2(len(data) + 1)))
    return bytes([length]).hex() + packed.tobytes().hex()


def likenesses(left: pa.Array, right: pa.Array) -> np.ndarray:
    """1 for equal digests down to 0 for the largest difference, pair by pair."""
    a, b = (
        np.frombuffer(bytes.fromhex("".join(x.to_pylist())), np.uint8).reshape(len(x), -1).astype(np.int16)
        for x in (left, right)
    )
    apart = np.minimum(np.abs(a[:, 0] - b[:, 0]), LENGTH_MOST).astype(np.int64)
    for shift in (0, 2, 4, 6):
        apart += np.abs((a[:, 1:] >> shift & 3) - (b[:, 1:] >> shift & 3)).sum(axis=1)
    return 1 - apart / (3 * BUCKETS + LENGTH_MOST)


def fingerprint(text: Column) -> Column:
    """Digest of a text column; a null text counts as empty."""

    @F.arrow_udf("string")
    def digests(texts: pa.Array) -> pa.Array:
        return pa.array((digest(t.as_py()) for t in texts), pa.string())

    return digests(F.coalesce(text, F.lit("")))


def likeness(left: Column, right: Column) -> Column:
    """Likeness, from 0 to 1, of two digest columns."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(likenesses(a, b) if len(a) else [], pa.float64())

    return compare(left, right)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) of every row; equal texts have equal fingerprints.

    Texts under three bytes have empty buckets and differ only in their length.
    """
    source = id_and_text(docs)
    return source.select("doc_id", fingerprint(source["text"]).alias("fingerprint"))
