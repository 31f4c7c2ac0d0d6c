"""Minimal perfect hashing of a set of 64-bit keys, on whole arrays."""

from __future__ import annotations

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    out = (keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(29))


class PerfectHash:
    """Numbers n distinct keys from 0 to n - 1, and tells any other key apart.

    Every key whose place on the first level is its own stays there; the others
    go on to the next, smaller level.  A key's number is the count of taken places
    before its own.  The keys are kept by number, to verify each answer."""

    def __init__(self, keys: np.ndarray):
        left = np.unique(np.asarray(keys, np.uint64))
        taken, self.first, self.sizes = [], [], []
        while len(left):
            self.first.append(sum(self.sizes))
            self.sizes.append(2 * len(left))
            place = _mixed(left, len(taken)) % np.uint64(self.sizes[-1])
            alone = np.bincount(place.astype(np.int64), minlength=self.sizes[-1]) == 1
            taken.append(alone)
            left = left[~alone[place.astype(np.int64)]]
        taken = np.concatenate(taken) if taken else np.zeros(0, bool)
        self.number = np.where(taken, np.cumsum(taken) - 1, -1).astype(np.int32)
        self.keys = np.zeros(int(taken.sum()), np.uint64)
        all_keys = np.unique(np.asarray(keys, np.uint64))
        self.keys[self._find(all_keys)] = all_keys

    def __len__(self) -> int:
        return len(self.keys)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (first, size) in enumerate(zip(self.first, self.sizes)):
            found = self.number[first + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)]
            out[left] = found
            left = left[found < 0]
            if not len(left):
                break
        return out

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The numbers of the keys.  A key that isn't in the set raises a KeyError."""
        numbers = self._find(keys)
        if len(keys) and (numbers.min() < 0 or (self.keys[numbers] != keys).any()):
            raise KeyError("not in the set of keys")
        return numbers
