"""Pack token sequences into training windows by best-fit decreasing.

Overlong documents are first cut into full windows.  The remaining pieces, by
falling length, each go to the open window they fill most tightly, found in a
segment tree over the remaining capacities.  Pieces are dealt at random into
groups of bounded size, so that packing runs in parallel and a group fits in
one task; a group has thousands of pieces, which is enough to fill its windows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotables.llm.common import id_and_text, written
from biotables.llm.tokens import encoder, read_definition

WINDOW = 2048
END_ID = 1
GROUP_PIECES = 16384

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, deal long"
PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class OpenWindows:
    """Open windows by remaining capacity, with a segment tree to find the tightest."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.by_capacity: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, capacity: int) -> None:
        self.by_capacity[capacity].append(window)
        self._add(capacity, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, capacity) of the tightest window that fits."""
        node = self.leaves + length
        if not self.count[node]:
            # Climb until a right-hand neighbour has windows, then go down leftmost.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.by_capacity[capacity].pop(), capacity


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(window number, offset in it) for each length; no length exceeds ``window``."""
    number = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    opened, windows = OpenWindows(window), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        found = opened.take(length)
        if found is None:
            found, windows = (windows, window), windows + 1
        number[i], offset[i] = found[0], window - found[1]
        if found[1] > length:
            opened.put(found[0], found[1] - length)
    return number, offset


def token_pieces(docs: DataFrame, definition: str, window: int, end_id: int) -> DataFrame:
    """Cut every document's ids, with its end id, into pieces of at most ``window``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = encoder(definition), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = ids_of(text.as_py()) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    crc = zlib.crc32(piece)
                    deal = zlib.crc32(start.to_bytes(8, "little"), crc ^ len(rows))
                    rows.append((doc_id.as_py(), start, len(piece) // 4, crc, total, deal))
            columns = zip(*rows) if rows else [[]] * 6
            yield pa.record_batch(
                [pa.array(c, pa.int64()) for c in columns],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "deal"],
            )

    return id_and_text(docs).mapInArrow(cut, PIECES)


def pack(pieces: DataFrame, window: int = WINDOW, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place pieces (with ``length`` and a random ``deal``) into windows.

    ``pieces`` must be a stored table: it is read twice, to count and to pack.
    """
    groups = -(-pieces.count() // group_pieces) or 1

    def place(table: pa.Table) -> pa.Table:
        number, offset = best_fit_decreasing(table["length"].to_numpy(), window)
        group = table["packing_group"][0].as_py()
        return (
            table.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            .append_column("sequence_id", pa.array((group << 32) + number))
            .append_column("offset", pa.array(offset))
        )

    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("deal", "doc_id"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(place, PACKED)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = WINDOW, end_id: int = END_ID
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most ``window`` ids.

    One row per piece: its document and place there (``start``, ``length``), the
    checksum of its ids, and its sequence and place there.  Null and empty
    texts are a single end id.  Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, read_definition(tokenizer_file), window, end_id)
    return pack(written(pieces, "token-pieces"), window)
