"""Minimal perfect hashing of 64-bit keys with Numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from coinlens.llm.words import mixed

#: Slots per key at each level; more slots need fewer levels.
SPACE = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = (level + 1) * 0x9E3779B97F4A7C15 % 2**64
    return (mixed(keys + np.uint64(seed)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Maps n distinct keys to 0..n-1 without storing them.

    At each level, keys alone in their slot take it and the others go on to the
    next level.  A key's number is that of the taken slots before its own.
    """

    levels: list[np.ndarray]  # taken slots as bits, in 64-bit words
    sizes: list[int]
    before: list[np.ndarray]  # taken slots before each word, in all levels

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` must be distinct."""
        levels, sizes, before, taken = [], [], [], 0
        while len(keys):
            size = -(-SPACE * len(keys) // 64) * 64
            slots = _slots(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            levels.append(words)
            sizes.append(size)
            before.append(taken + np.concatenate([[0], counts[:-1]]))
            taken += int(counts[-1])
            keys = keys[~alone[slots]]
        return cls(levels, sizes, before)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; for other values any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (words, size, before) in enumerate(zip(self.levels, self.sizes, self.before)):
            slots = _slots(keys[left], level, size)
            word, bit = words[slots >> 6], (slots & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[slots >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return found
