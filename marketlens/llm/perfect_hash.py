"""A minimal perfect hash over distinct 64-bit keys, built level by level.

At each level the remaining keys are hashed to a bit array; keys alone on their
bit keep it, the others go on to the next level. A key's slot is the rank of its
bit among all set bits, so ``n`` keys take exactly the slots 0 to n-1.
"""

from __future__ import annotations

import numpy as np

BITS_PER_KEY = 2
MAX_LEVELS = 40


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit integers; one to one for each seed."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Slots of distinct keys. Other keys get a slot as well, or -1."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, leftover: np.ndarray):
        self.sizes, self.bits, self.leftover = sizes, bits, leftover
        self._starts = np.concatenate([[0], np.cumsum(sizes)])
        self._set = np.unpackbits(bits, count=int(self._starts[-1])).astype(bool)
        self._rank = np.cumsum(self._set) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, sizes, levels = np.asarray(keys).astype(np.uint64), [], []
        while len(left) and len(levels) < MAX_LEVELS:
            size = max(8, BITS_PER_KEY * len(left))
            at = mix(left, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at.astype(np.int64)]]
        bits = np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8)
        return cls(np.array(sizes, np.int64), bits, np.sort(left))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        keys = np.asarray(keys).astype(np.uint64)
        slots, open_keys = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = (mix(keys[open_keys], level) % np.uint64(size)).astype(np.int64) + self._starts[level]
            hit = self._set[at]
            slots[open_keys[hit]] = self._rank[at[hit]]
            open_keys = open_keys[~hit]
        if len(self.leftover) and len(open_keys):
            at = np.searchsorted(self.leftover, keys[open_keys]).clip(max=len(self.leftover) - 1)
            hit = self.leftover[at] == keys[open_keys]
            slots[open_keys[hit]] = (self._rank[-1] + 1 if len(self._rank) else 0) + at[hit]
        return slots
