"""Stretches of words that repeat with a period, such as a line said over and over.

A run with period ``q`` agrees with itself ``q`` words on.  That overlap has a
minimum length, so word k-grams of this length, found twice in a document, are
seeds of all runs.  Periods are searched by ranges: for periods from ``lo`` on the
overlap is so long that a k-gram covers a whole period, and then the next place of
the run's first k-gram is exactly one period on.  So neighbouring places of a k-gram
are enough, and work grows with the text, not with the pairs of equal k-grams.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biotables.llm.common import packed_rows

# A run has at least this many words and this many periods.
MIN_WORDS = 6
MIN_PERIODS = 4

RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """64-bit hashes of pairs of neighbouring grams."""
    mixed = (left ^ (right * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _agreement(words: np.ndarray, i: int, j: int) -> int:
    """How many words from ``i`` on equal those from ``j`` on, with ``i`` before ``j``."""
    start, step = j, 64
    while j < len(words):
        part = words[j : j + step]
        differs = np.flatnonzero(words[i : i + len(part)] != part)
        if len(differs):
            return j + int(differs[0]) - start
        i, j, step = i + len(part), j + len(part), 2 * step
    return len(words) - start


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of a text, given as numbers of its words."""
    n, runs = len(words), []
    grams, width = _joined(words.astype(np.uint64), np.uint64(1)), 1
    shortest = 1
    covered: dict[int, int] = {}  # for each lag, how far it has been extended
    while max(MIN_WORDS, MIN_PERIODS * shortest) <= n:
        k = max(MIN_WORDS, MIN_PERIODS * shortest) - shortest
        while 2 * width <= k:
            grams, width = _joined(grams[:-width], grams[width:]), 2 * width
        seeds = _joined(grams[: n - k + 1], grams[k - width :])
        order = np.argsort(seeds, kind="stable")
        again = seeds[order[1:]] == seeds[order[:-1]]
        if not again.any():  # then no longer k-gram occurs twice either
            break
        at = order[:-1][again]
        lag = order[1:][again] - at
        wanted = (lag >= shortest) & (lag <= k)
        by_place = np.argsort(at[wanted], kind="stable")
        for i, q in zip(at[wanted][by_place].tolist(), lag[wanted][by_place].tolist()):
            if i < covered.get(q, 0):
                continue
            length = _agreement(words, i, i + q) + q
            covered[q] = i + length - q
            if length >= max(MIN_WORDS, MIN_PERIODS * q):
                runs.append((i, length, q))
        shortest = k + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(text: str) -> tuple[list[tuple[int, int, int]], str]:
    """The runs of a text, and its words without those behind a run's first period."""
    words = text.encode("utf-8", "replace").split()
    number = {word: i for i, word in enumerate(words)}
    runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = compress(words, (np.cumsum(edges) == 0).tolist())
    return runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Return (row, doc_id, runs, collapsed), one row for each row of ``docs``.

    Words lie between ASCII white space and are compared exactly.  ``runs`` lists
    (start, length, period) in words by start, then period; ``collapsed`` has the
    words that are left, joined by single spaces.  Null and empty texts have no run
    and an empty ``collapsed``.  ``row`` holds the columns of ``docs``.
    """

    @F.arrow_udf(FOUND)
    def collapsed(texts: pa.Array) -> pa.Array:
        found = [collapse(text.as_py()) for text in texts]
        flat = [run for runs, _ in found for run in runs]
        ends = np.cumsum([0, *(len(runs) for runs, _ in found)]).astype(np.int32)
        columns = np.array(flat, np.int64).reshape(-1, 3).T
        runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUNS)))
        return pa.StructArray.from_arrays([runs, pa.array([kept for _, kept in found], pa.string())], ["runs", "collapsed"])

    return packed_rows(docs).withColumn("found", collapsed("text")).select("row", "doc_id", "found.*")
