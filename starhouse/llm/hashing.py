"""A hash table over whole arrays of keys."""

from __future__ import annotations

import numpy as np

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class HashIndex:
    """Finds the positions of many keys at once, by open addressing.

    ``keys`` are different integers from 0 up to 2^63 - 1.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.astype(np.int64), -1)  # the last stands for free slots
        bits = max(4, (2 * len(keys)).bit_length())
        self._shift, self._mask = np.uint64(64 - bits), (1 << bits) - 1
        self._slots = np.full(1 << bits, -1, dtype=np.int32)
        at, wanted = np.arange(len(keys)), self._home(self._keys[:-1])
        while len(at):  # each free slot takes one of the keys that ask for it, the others move on
            free = self._slots[wanted] < 0
            self._slots[wanted[free]] = at[free]
            rest = self._slots[wanted] != at
            at, wanted = at[rest], (wanted[rest] + 1) & self._mask

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * _FACTOR) >> self._shift).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, -1 for keys that are not there."""
        keys = np.ascontiguousarray(keys, dtype=np.int64)
        slots = self._home(keys)
        found = self._slots[slots]
        open_ = np.flatnonzero((found >= 0) & (self._keys[found] != keys))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & self._mask
            found[open_] = self._slots[slots[open_]]
            open_ = open_[(found[open_] >= 0) & (self._keys[found[open_]] != keys[open_])]
        return found
