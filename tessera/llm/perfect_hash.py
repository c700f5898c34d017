"""A minimal perfect hash: numbers a fixed set of keys without gaps, so that plain arrays can hold their values."""

from __future__ import annotations

import numpy as np

from tessera.llm.words import mix


class PerfectHash:
    """Gives each of n distinct unsigned 64-bit keys its own slot from 0 to n - 1.

    Keys are thrown into a table twice as large as their number. Those that fall
    alone get the next slots; the others go on to a smaller table with another
    hash. ``keys[slot]`` is kept, so a key outside the set is told apart.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        rest, taken = keys.astype(np.uint64), 0
        while len(rest):
            at = self._place(rest, len(self.levels), 2 * len(rest))
            n = np.bincount(at, minlength=2 * len(rest))
            alone = n == 1
            self.levels.append(np.where(alone, taken - 1 + np.cumsum(alone), -1).astype(np.int32))
            taken += int(alone.sum())
            rest = rest[n[at] > 1]
        self.keys = np.zeros(taken, np.uint64)
        self.keys[self._slots(keys.astype(np.uint64))] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        out, open_ = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, table in enumerate(self.levels):
            out[open_] = found = table[self._place(keys[open_], level, len(table))]
            open_ = open_[found < 0]
        return out

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for one that is not in the set."""
        keys = keys.astype(np.uint64)
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.keys[slots[known]] == keys[known]
        return np.where(known, slots, -1)
