"""A minimal perfect hash function: n known keys get the numbers 0 to n - 1.

Keys that fall on a bit of their own in a first bit array are settled by it;
the others try a second array, and so on. A key's number is how many settled
bits come before its own. That takes about four bits a key.
"""

from __future__ import annotations

import numpy as np

from fundflow.llm.words import mixed


class PerfectHash:
    def __init__(self, keys: np.ndarray):
        """``keys`` are distinct non-negative integers."""
        self.levels, before = [], 0
        while len(keys):
            size = len(keys) * 2 // 64 * 64 + 64
            place = self._places(keys, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            settled = np.bitwise_count(bits).astype(np.int64)
            self.levels.append((size, bits, before + np.cumsum(settled) - settled))
            before += int(settled.sum())
            keys = keys[~alone[place]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers. An unknown key gets any number or -1, so compare with the key kept there."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (size, bits, ranks) in enumerate(self.levels):
            place = self._places(keys[left], level, size)
            word, bit = bits[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (ranks[place >> 6] + below)[hit]
            left = left[~hit]
        return out
