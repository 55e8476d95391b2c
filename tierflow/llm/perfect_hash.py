"""Minimal perfect hashing: number a fixed set of keys from 0 without gaps."""

from __future__ import annotations

import numpy as np

from tierflow.llm.words import mix


class PerfectHash:
    """Numbers ``0 .. len(keys) - 1`` for distinct 64-bit keys.

    Every level hashes the keys that are left into twice as many slots. Keys alone in their
    slot stay there, the others move on to the next level. A key's number is the rank of its
    slot among the taken ones. The keys themselves are kept by number to verify look-ups.
    """

    def __init__(self, keys: np.ndarray) -> None:
        left, taken = np.unique(keys.astype(np.uint64)), []
        self.sizes: list[int] = []
        while len(left):
            size = 2 * len(left)
            slots = self._slots(left, len(self.sizes), size)
            counts = np.bincount(slots, minlength=size)
            taken.append(counts == 1)
            self.sizes.append(size)
            left = left[counts[slots] > 1]
        flat = np.concatenate(taken) if taken else np.zeros(0, bool)
        self.ranks = np.where(flat, np.cumsum(flat) - 1, -1).astype(np.int32)
        self.keys = np.zeros(int(flat.sum()), np.uint64)
        distinct = np.unique(keys.astype(np.uint64))
        self.keys[self._numbers(distinct)] = distinct

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((0x9E3779B97F4A7C15 * (level + 1)) & (2**64 - 1))
        return (mix(keys ^ seed) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        open_, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self.ranks[start + self._slots(keys[open_], level, size)]
            found[open_] = at
            open_, start = open_[at < 0], start + size
            if not len(open_):
                break
        return found

    def __len__(self) -> int:
        return len(self.keys)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for keys outside the set."""
        keys = keys.astype(np.uint64)
        if not len(self):
            return np.full(len(keys), -1, np.int64)
        found = self._numbers(keys)
        return np.where(self.keys[found] == keys, found, -1)
