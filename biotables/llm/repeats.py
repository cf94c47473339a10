"""Remove byte strings that occur more than once in a corpus.

A string of ``length`` bytes that starts at two places is found by sorting
suffixes.  Most text is unique, so only text that may repeat is sorted:

1. Every window of ``length`` bytes has an anchor, the smallest hash of the
   shorter strings in it.  Equal windows have equal anchors.  Neighbouring
   windows with one anchor form a cell.
2. An anchor that occurs once in the corpus has no repeats.  Cells that are
   equal as a whole repeat as a whole and are needed only once.
3. The different cells of an anchor are sorted together, as one text, by the
   difference-cover method, and neighbours in suffix order are compared.

An anchor with too many different cells for one task is not sorted there: the
windows of its cells are counted by hash over all tasks instead.

Passages can also be given by a number of words.  Stretches of that many words
that are shorter than ``length`` bytes are few, and are counted by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biotables.llm.common import doc_text, packed_rows, small_side, written
from biotables.llm.suffix_array import repeated_starts
from biotables.session import ship_package

LENGTH = 400
CHUNK = 1 << 17  # windows looked at together
CELL = 1 << 12  # windows in a cell at most
SORTED_BYTES = 1 << 19  # text sorted in one task at a time
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1

CELLS = "anchor long, content long, id long, text_hash long, start long, windows int, twice boolean"


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]))


class RollingHash:
    """Hashes of all strings of a fixed size, the same wherever a string lies."""

    def __init__(self, most: int):
        self.up, self.down = _powers(BASE, most), _powers(pow(BASE, -1, 1 << 64), most)

    def __call__(self, text: np.ndarray, size: int) -> np.ndarray:
        sums = np.concatenate([[np.uint64(0)], np.cumsum((text + np.uint64(1)) * self.up[: len(text)])])
        h = (sums[size:] - sums[:-size]) * self.down[: len(text) - size + 1]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h ^ h >> np.uint64(29)


def _smallest(values: np.ndarray, width: int, ufunc: np.ufunc = np.minimum) -> np.ndarray:
    """Minimum (or maximum) of every run of ``width`` values, from two sweeps."""
    fill = MASK if ufunc is np.minimum else 0
    blocks = np.concatenate([values, np.full(-len(values) % width, fill, np.uint64)]).reshape(-1, width)
    ahead = ufunc.accumulate(blocks, axis=1).ravel()
    behind = ufunc.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return ufunc(behind[:n], ahead[width - 1 : width - 1 + n])


def cells(text: bytes, length: int, rolling: RollingHash) -> Iterator[tuple[int, int, int, int, bool]]:
    """(anchor, content, start, windows, twice) of each cell of a text.

    ``twice``: the anchor lies at two places of the text, so that windows of one
    cell may equal each other.
    """
    size = max(1, length * 3 // 8)
    width = length - size + 1
    for base in range(0, len(text) - length + 1, CHUNK):
        part = np.frombuffer(text, np.uint8)[base : base + CHUNK + length - 1]
        hashes = rolling(part.astype(np.uint64), size)
        anchors = _smallest(hashes, width)
        # Places whose hash is the anchor of some window around them.
        edge = np.concatenate([np.zeros(width - 1, np.uint64), anchors, np.zeros(width - 1, np.uint64)])
        places = np.sort(hashes[_smallest(edge, width, np.maximum) == hashes])
        twice = set(places[1:][places[1:] == places[:-1]].tolist())
        cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
        bounds = np.unique(np.concatenate([[0], cuts, np.arange(0, len(anchors), CELL), [len(anchors)]])).tolist()
        firsts = anchors[bounds[:-1]].tolist()
        view = memoryview(text)
        for anchor, lo, hi in zip(firsts, bounds, bounds[1:]):
            content = xxhash.xxh3_64_intdigest(view[base + lo : base + hi + length - 1])
            yield anchor, content, base + lo, hi - lo, anchor in twice


def text_cells(texts: DataFrame, length: int) -> DataFrame:
    """Cells of all texts, each named by its document's id and a hash of its text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(CHUNK + length)
        names = [c.split()[0] for c in CELLS.split(", ")]
        for batch in batches:
            found = [[] for _ in names]
            for i, h, text in zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                for anchor, content, start, windows, twice in cells(text.as_py(), length, rolling):
                    for column, value in zip(found, (anchor, content, i, h, start, windows, twice)):
                        column.append(value)
            signed = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in found[:2]]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_())
            yield pa.record_batch([*signed, *(pa.array(c, t) for c, t in zip(found[2:], types))], names=names)

    return texts.mapInArrow(cut, CELLS)


FOUND = "anchor long, content long, first int, last int"


def _runs(anchor: list[int], content: list[int], cell: np.ndarray, at: np.ndarray) -> pa.Table:
    """Runs of neighbouring windows, given as (cell, place) in order, as FOUND rows."""
    new = np.ones(len(at), bool)
    new[1:] = (cell[1:] != cell[:-1]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(at)]])[: len(first)] - 1
    owner = cell[first]
    columns = [np.asarray(anchor, np.int64)[owner], np.asarray(content, np.int64)[owner]]
    return pa.table([*columns, at[first].astype(np.int32), at[last].astype(np.int32)], names=["anchor", "content", "first", "last"])


def sorted_repeats(members: DataFrame, groups: int, length: int) -> DataFrame:
    """Repeated windows among cells that share an anchor, by suffix order.

    Anchors are dealt to groups of bounded size; strings of different anchors
    cannot be equal, so nothing is missed between groups.
    """

    def find(table: pa.Table) -> pa.Table:
        texts = table["cell"].to_pylist()
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        windows = table["windows"].to_numpy()
        cell = np.repeat(np.arange(len(texts)), windows)
        at = np.concatenate([np.arange(w) for w in windows])
        starts = begins[cell] + at
        found = repeated_starts(np.frombuffer(b"".join(texts), np.uint8), starts, length)
        which = np.searchsorted(starts, found)
        return _runs(table["anchor"].to_numpy(), table["content"].to_numpy(), cell[which], at[which])

    group = F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group")
    return members.select(group, "anchor", "content", "windows", "cell").groupBy("group").applyInArrow(find, FOUND)


def counted_repeats(members: DataFrame, length: int) -> DataFrame:
    """The same for anchors with too many cells to sort in one task: count by hash."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = RollingHash(CELL + length)
        for batch in batches:
            for anchor, content, text in zip(batch["anchor"], batch["content"], batch["cell"]):
                hashes = rolling(np.frombuffer(text.as_py(), np.uint8).astype(np.uint64), length)
                n = len(hashes)
                columns = [np.full(n, anchor.as_py()), np.full(n, content.as_py()), np.arange(n, dtype=np.int32), hashes.view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["anchor", "content", "first", "hash"])

    rows = members.select("anchor", "content", "cell").mapInArrow(windows, "anchor long, content long, first int, hash long")
    repeated = rows.groupBy("anchor", "hash").count().filter("count > 1").select("anchor", "hash")
    return rows.join(repeated, ["anchor", "hash"], "left_semi").select("anchor", "content", "first", F.col("first").alias("last"))


def merged_runs(found: DataFrame) -> DataFrame:
    """(anchor, content, runs): one row for each cell, with its repeated windows as
    runs (first, last) that neither meet nor overlap."""
    cell = Window.partitionBy("anchor", "content").orderBy("first")
    reach = F.max("last").over(cell.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first") <= reach + 1, 0).otherwise(1)
    numbered = found.select("*", begins.alias("begins")).select("*", F.sum("begins").over(cell).alias("run"))
    return (
        numbered.groupBy("anchor", "content", "run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("anchor", "content")
        .agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    )


def named_texts(docs: DataFrame) -> DataFrame:
    """Texts as bytes, with a name (id, text_hash) that equal rows share."""
    ship_package(docs.sparkSession)
    text = doc_text(docs)
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(0)).alias("id"),
        F.xxhash64(text).alias("text_hash"),
        text.cast("binary").alias("text"),
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """(id, text_hash, spans): byte ranges covered by strings that occur elsewhere."""
    texts = named_texts(docs)
    all_cells = written(text_cells(texts, length), "text-cells")
    anchors = written(
        all_cells.groupBy("anchor").agg(F.count("*").alias("n"), F.max("twice").alias("twice")).filter("n > 1 OR twice").select("anchor"),
        "repeated-anchors",
    )
    shared = written(all_cells.join(small_side(anchors), "anchor", "left_semi"), "shared-cells")
    distinct = written(
        shared.groupBy("anchor", "content").agg(
            F.count("*").alias("copies"), F.max("twice").alias("twice"),
            F.min(F.struct("id", "text_hash", "start", "windows")).alias("at"),
        ),
        "distinct-cells",
    )
    # Anchors whose cells differ, or may repeat within themselves, are sorted.
    size = F.sum(F.col("at.windows") + (length - 1))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("twice").alias("twice"), size.alias("bytes"))
    sizes = written(sizes.filter("kinds > 1 OR twice").select("anchor", "bytes"), "anchor-sizes")
    places = written(
        distinct.join(small_side(sizes), "anchor").select("at.*", "anchor", "content", "bytes"), "cell-places"
    )
    cell = F.substring(F.col("text"), F.col("start").cast("int") + 1, F.col("windows") + (length - 1))
    members = written(
        texts.join(small_side(places), ["id", "text_hash"])
        .select("anchor", "content", "windows", "bytes", cell.alias("cell"))
        .dropDuplicates(["anchor", "content"]),
        "cell-texts",
    )
    total = members.agg(F.coalesce(F.sum(F.octet_length("cell")), F.lit(0))).first()[0]
    small = members.filter(F.col("bytes") <= 2 * SORTED_BYTES)
    large = members.filter(F.col("bytes") > 2 * SORTED_BYTES)
    whole = distinct.filter("copies > 1").select("anchor", "content", F.lit(0).alias("first"), (F.col("at.windows") - 1).alias("last"))
    found = (
        sorted_repeats(small, total // SORTED_BYTES + 1, length)
        .unionByName(counted_repeats(large, length))
        .unionByName(whole)
    )
    runs = written(merged_runs(found), "repeated-windows")
    spans = F.transform(
        "runs",
        lambda r: F.struct((F.col("start") + r["first"]).alias("start"), (F.col("start") + r["last"] + length).alias("stop")),
    )
    return (
        shared.join(runs, ["anchor", "content"])
        .groupBy("id", "text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list(spans))).alias("spans"))
    )


STRETCHES = "id long, text_hash long, starts array<long>, stops array<long>, hashes array<long>"
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def short_stretches(text: bytes, words: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``words`` whole words of under ``length`` bytes starts and stops."""
    edges = np.flatnonzero(np.diff(IS_SPACE[np.frombuffer(text, np.uint8)], prepend=True, append=True))
    starts, stops = edges[::2], edges[1::2][words - 1 :]
    starts = starts[: len(stops)]
    short = stops - starts < length
    return starts[short], stops[short]


def repeated_stretches(docs: DataFrame, words: int, length: int) -> DataFrame:
    """(id, text_hash, spans): byte ranges of ``words`` words, under ``length`` bytes
    together, that occur elsewhere.

    Stretches stay together in one row for each text, and are counted in every task
    before they are shuffled, so a passage that all texts share costs little.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, h, value in zip(batch["id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                text = value.as_py()
                starts, stops = (places.tolist() for places in short_stretches(text, words, length))
                if starts:
                    hashes = np.array([xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts, stops)], np.uint64)
                    rows.append((i, h, starts, stops, hashes.view(np.int64)))
            columns = zip(*rows) if rows else [[]] * 5
            types = (pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3)
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["id", "text_hash", "starts", "stops", "hashes"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, counts = np.unique(batch["hashes"].flatten().to_numpy(zero_copy_only=False), return_counts=True)
            yield pa.record_batch([pa.array(hashes, pa.int64()), pa.array(counts, pa.int64())], names=["hash", "n"])

    found = written(named_texts(docs).mapInArrow(find, STRETCHES), "short-stretches")
    counts = found.select("hashes").mapInArrow(tally, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
    repeated = written(counts.filter("n > 1").select("hash"), "repeated-stretches")
    # Hashes meet in blocks of about a hundred: a row for each text and block.
    blocks = F.lit(repeated.count() // 100 + 1)
    wanted = written(
        repeated.groupBy(F.pmod("hash", blocks).alias("block")).agg(F.collect_list("hash").alias("wanted")), "stretch-blocks"
    )
    held = found.select("*", F.explode(F.array_distinct(F.transform("hashes", lambda h: F.pmod(h, blocks)))).alias("block"))
    spans = F.filter(F.arrays_zip("starts", "stops", "hashes"), lambda s: F.array_contains("wanted", s["hashes"]))
    return (
        held.join(small_side(wanted, 10_000), "block")
        .select("id", "text_hash", F.transform(spans, lambda s: F.struct(s["starts"].alias("start"), s["stops"].alias("stop"))).alias("spans"))
        .filter(F.size("spans") > 0)
        .groupBy("id", "text_hash")
        .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
    )


def without_spans(text: Column, spans: Column) -> Column:
    """The text without some byte ranges, with the number of bytes and runs removed."""

    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = []
        for text, spans in zip(texts, ranges):
            data, merged = text.as_py(), []
            for r in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                if merged and r[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], r[1])
                else:
                    merged.append([*r])
            edges = [0, *(e for r in merged for e in r), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append({"kept": kept, "n_removed": len(data) - len(kept), "n_spans": len(merged)})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return cut(text, spans)


def cut_texts(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """(row, doc_id, text, kept, n_removed, n_spans) without repeated strings.

    Every byte goes that lies in a string of ``length`` bytes which also starts
    anywhere else, in the same document or another one, the first occurrence
    included.  With ``words``, so does every string of that many whole words,
    however short.  Texts are bytes; null texts count as empty.  Texts shorter
    than both stay whole.  Repeated rows repeat each other.
    """
    spans = repeated_spans(docs, length)
    if words:
        both = spans.unionByName(repeated_stretches(docs, words, length))
        spans = both.groupBy("id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = written(spans, "repeated-spans")
    rows = packed_rows(docs).select(
        "row", "doc_id", F.col("text").cast("binary").alias("text"),
        F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64("text").alias("text_hash"),
    )
    # Spans have no fixed size, so they are never broadcast.
    cut = rows.join(spans.hint("merge"), ["id", "text_hash"], "left").withColumn("cut", without_spans(F.col("text"), F.col("spans")))
    return cut.select("row", "doc_id", "text", "cut.*")


def drop_repeats(docs: DataFrame, length: int = LENGTH, words: int | None = None) -> DataFrame:
    """Rows of ``docs`` with repeated strings of ``length`` bytes, or ``words`` words, cut
    from their texts.

    Characters cut in half go as a whole, and ``n_chars``, if there, follows the
    text.  Rows without repeats, and other columns, are left as they are.
    """
    cut = cut_texts(docs, length, words)
    left = F.regexp_replace(F.expr("make_valid_utf8(CAST(kept AS string))"), "�", "")
    changed = F.col("n_removed") > 0
    text = F.when(changed, left).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.when(changed, F.length(left)).otherwise(F.col("row.n_chars")) if "n_chars" in docs.columns else None}
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))
