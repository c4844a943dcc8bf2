"""A minimal perfect hash of 64-bit keys, with numpy.

Each level is a bit field about twice as long as the keys that reach it.  A key
alone at its place sets that bit and is done; the others go to the next level.
A key's index is the number of set bits before its own, so n keys have the
indices 0 to n - 1.  A key that was not in the set may get any index, hence the
keys are kept in the order of their indices and compared.
"""

from __future__ import annotations

import numpy as np


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Pseudo-random places below ``size``, different ones on each level."""
    x = keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Indices of a fixed set of distinct keys; ``keys`` holds them in that order."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.uint64)
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []  # set bits, and the index each would have
        found, n, left = [], 0, keys
        while len(left):
            size = 2 * len(left) + 1
            places = _places(left, len(self.levels), size)
            alone = np.bincount(places, minlength=size) == 1
            self.levels.append((alone, (n + np.cumsum(alone) - alone).astype(np.int32)))
            done = alone[places]
            found.append(left[done][np.argsort(places[done])])
            n, left = n + len(found[-1]), left[~done]
        self.keys = np.concatenate([*found, np.zeros(0, np.uint64)])

    def index(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key, -1 for keys that are not in the set."""
        keys = np.asarray(keys, np.uint64)
        index, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (alone, first) in enumerate(self.levels):
            places = _places(keys[left], level, len(alone))
            done = alone[places]
            index[left[done]] = first[places[done]]
            left = left[~done]
        held = index >= 0
        held[held] = self.keys[index[held]] == keys[held]
        return np.where(held, index, -1)
