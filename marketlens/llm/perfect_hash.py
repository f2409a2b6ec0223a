"""A minimal perfect hash over integer keys, vectorised with numpy.

Keys are hashed into a bit array twice their number. Those that have a bit to themselves are
placed; the others go on to a smaller array, and so on. A key's number is the count of set
bits before its own, so n keys get the numbers 0 to n - 1. About three bits a key are kept.
"""

from __future__ import annotations

import numpy as np

_ODD = 0x9E3779B97F4A7C15


def scramble(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """A permutation of the 64-bit integers: xor-shifts and odd multipliers (SplitMix64)."""
    x = keys.astype(np.uint64) + np.uint64((salt + 1) * _ODD % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self._before = np.cumsum(bits) - bits

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """``keys`` must differ from each other."""
        levels = []
        while len(keys):
            size = 2 * len(keys)
            place = cls._place(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[place]]
        return cls(np.array([len(x) for x in levels], np.int64), np.concatenate([np.zeros(0, bool), *levels]))

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (scramble(keys, level) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for keys it wasn't built with, any number or -1."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        start = 0
        for level, size in enumerate(self.sizes.tolist()):
            place = start + self._place(keys[open_], level, size)
            hit = self.bits[place]
            found[open_[hit]] = self._before[place[hit]]
            open_ = open_[~hit]
            start += size
        return found
