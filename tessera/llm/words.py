"""Word positions and 64-bit word hashes of whole Arrow batches, computed with numpy.

A word is a maximal run of bytes outside a separator set. All separators are
ASCII, so words found in UTF-8 bytes are the words of the text. Hashes depend
only on a word's bytes, so every task and every run gives the same ones.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Space and the control characters from tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True

_STEP = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_UP, _DOWN = powers(_BASE, _STEP + 1), powers(_INVERSE, _STEP + 1)


class Words(NamedTuple):
    """Words of a run of documents, in order.

    ``first[d]:first[d + 1]`` are the words of document ``d``; ``start`` and
    ``end`` are byte offsets into ``data``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def text_slices(column: pa.Array | pa.ChunkedArray, most_bytes: int = 1 << 21):
    """Yield (first row, last row, bytes, offsets) of runs of rows of about ``most_bytes``.

    A null counts as an empty text. A longer text stands alone, whole.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, "right")) - 1)
        to = min(to, len(column))
        yield row, to, data[offsets[row]:offsets[to]], offsets[row:to + 1] - offsets[row]
        row = to


def hashes_of(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word's bytes, taken from prefix sums over stretches of text."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        at = start[i]
        to = max(i + 1, int(np.searchsorted(end, at + _STEP, "right")))
        n = int(end[to - 1] - at)
        up, down = (_UP, _DOWN) if n <= _STEP else (powers(_BASE, n + 1), powers(_INVERSE, n + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTES[data[at:at + n]] * up[:n], out=sums[1:])
        s, e = start[i:to] - at, end[i:to] - at
        out[i:to] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        i = to
    return out


def find_words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = SPACES) -> Words:
    """Words of the documents that ``offsets`` delimits in ``data``; none spans two documents."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separators[data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
    cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]  # a word on both sides of the cut
    if len(cuts):
        start, end = np.sort(np.concatenate([start, cuts])), np.sort(np.concatenate([end, cuts]))
    return Words(data, start, end, hashes_of(data, start, end), np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, by its first position; runs may span documents."""
    n = len(words)
    if n < size:
        return np.empty(0, np.uint64)
    out = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        out *= _BASE
        out += words[i:n - size + 1 + i]
    return mix(out)
