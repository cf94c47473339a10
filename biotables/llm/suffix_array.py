"""Suffix order of a byte text by the difference-cover method, on NumPy arrays.

The suffixes at two of every three places are sorted by their first three
symbols and named by their rank; where names repeat, the string of names is
sorted the same way.  The suffixes at the third places follow from one symbol
and a known rank, and both orders are merged.
"""

from __future__ import annotations

import numpy as np


def _keys(*columns: np.ndarray) -> np.ndarray:
    """One integer for each row, in the order of the rows by column."""
    key = columns[0]
    for column in columns[1:]:
        width = int(column.max(initial=0)) + 1
        if int(key.max(initial=0)) >= (1 << 62) // width:
            key = _names(key)
        key = key * width + column
    return key


def _names(key: np.ndarray) -> np.ndarray:
    """Rank of each value among the distinct values."""
    order = np.argsort(key)
    ordered = key[order]
    names = np.empty(len(key), np.int64)
    names[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])[: len(key)])
    return names


def suffix_ranks(symbols: np.ndarray, depth: int, covered: int = 1) -> np.ndarray:
    """For each suffix the number of smaller ones, judged by ``depth`` bytes or more.

    ``symbols`` are positive integers that each stand for ``covered`` bytes.
    Suffixes that agree that far share a rank.
    """
    n = len(symbols)
    s = np.concatenate([symbols, np.zeros(4, np.int64)])
    first, second, third = (np.arange(k, n + 1, 3) for k in (1, 2, 0))
    sampled = np.concatenate([first, second])
    names = _names(_keys(s[sampled], s[sampled + 1], s[sampled + 2]))
    if 3 * covered < depth and int(names.max()) + 1 < len(names):
        names = suffix_ranks(names + 1, depth, 3 * covered)
    rank = np.zeros(n + 4, np.int64)
    rank[sampled] = names + 1

    # Places 0 and 1 compare by a symbol and a sampled rank, places 0 and 2 by two
    # symbols and a sampled rank.  Each suffix counts the smaller ones of each kind.
    one = _keys(s[: n + 1], rank[1 : n + 2])
    two = _keys(s[: n + 1], s[1 : n + 2], rank[2 : n + 3])
    ones, twos = np.sort(one[third]), np.sort(two[third])
    total = np.empty(n + 1, np.int64)
    total[third] = (
        np.searchsorted(ones, one[third])
        + np.searchsorted(np.sort(one[first]), one[third])
        + np.searchsorted(np.sort(two[second]), two[third])
    )
    before = np.concatenate([[0], np.cumsum(np.bincount(names))])
    total[first] = before[names[: len(first)]] + np.searchsorted(ones, one[first])
    total[second] = before[names[len(first) :]] + np.searchsorted(twos, two[second])
    return total[:n]


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int, rows: int = 1 << 14) -> np.ndarray:
    """Which of ``starts`` begin a string of ``length`` bytes that others begin too.

    In suffix order, equal strings are neighbours, so each start is compared
    with the next one only.
    """
    ordered = starts[np.argsort(suffix_ranks(text.astype(np.int64) + 1, length)[starts], kind="stable")]
    windows = np.lib.stride_tricks.sliding_window_view(text, length)
    same = np.zeros(len(ordered) + 1, bool)  # same[i]: equal to the one before
    for at in range(1, len(ordered), rows):
        here, before = ordered[at : at + rows], ordered[at - 1 : at - 1 + min(rows, len(ordered) - at)]
        same[at : at + len(here)] = (windows[here] == windows[before]).all(axis=1)
    return np.sort(ordered[same[:-1] | same[1:]])
