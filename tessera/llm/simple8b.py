"""Simple-8b coding of unsigned integers: several per 64-bit word, coded and decoded with numpy.

The top four bits of a word select how many values share its other 60 bits.
Values are coded in blocks that begin at a word of their own, so a reader can
start at any block. A value of more than 60 bits is an escape: its word holds a
number in the list of such values, which is kept beside the words.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, by selector.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.uint64)
ESCAPE = 15
_MOST = (np.uint64(1) << WIDTHS) - np.uint64(1)
_HELD = np.zeros(16, np.int64)
_HELD[:14], _HELD[ESCAPE] = COUNTS, 1


def encode(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, first word of each block, escaped values) of blocks that begin at ``first``, the last entry being the end."""
    n = len(values)
    values = values.astype(np.uint64)
    first = np.asarray(first, np.int64)
    need = np.searchsorted(_MOST, values).astype(np.uint8)
    left = np.repeat(first[1:], np.diff(first)) - np.arange(n)
    choice = np.full(n, 13, np.uint8)
    choice[need == 14] = ESCAPE
    most, span = {1: need}, 1
    while span < 32:
        m = most[span].copy()
        np.maximum(m[:max(0, n - span)], most[span][span:], out=m[:max(0, n - span)])
        span *= 2
        most[span] = m
    for c in range(12, -1, -1):  # from few values per word to many: the last that fits stays
        k = int(COUNTS[c])
        if k > n:
            continue
        p = 1 << (k.bit_length() - 1)
        whole = np.maximum(most[p][:n - k + 1], most[p][k - p:n - p + 1])
        choice[:n - k + 1][(whole <= c) & (left[:n - k + 1] >= k)] = c
    at, starts = first[:-1][np.diff(first) > 0], []
    end = first[1:][np.diff(first) > 0]
    while len(at):  # one word of every block at a time
        starts.append(at)
        at = at + _HELD[choice[at]]
        at, end = at[at < end], end[at < end]
    starts = np.sort(np.concatenate(starts)) if starts else np.empty(0, np.int64)
    chosen = choice[starts]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for c in range(14):
        rows = np.flatnonzero(chosen == c)
        for i in range(int(COUNTS[c])):
            words[rows] |= values[starts[rows] + i] << (WIDTHS[c] * np.uint64(i))
    escaped = np.flatnonzero(chosen == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, first), values[starts[escaped]]


def decode(words: np.ndarray, large: np.ndarray | None = None) -> np.ndarray:
    """All values of the words; ``large`` holds the escaped ones."""
    chosen = (words >> np.uint64(60)).astype(np.uint8)
    count = _HELD[chosen]
    at = np.cumsum(count) - count
    out = np.empty(int(count.sum()), np.uint64)
    for c in range(14):
        rows = np.flatnonzero(chosen == c)
        for i in range(int(COUNTS[c])):
            out[at[rows] + i] = (words[rows] >> (WIDTHS[c] * np.uint64(i))) & _MOST[c]
    if large is not None:
        escaped = chosen == ESCAPE
        out[at[escaped]] = large[words[escaped] & _MOST[13]]
    return out
