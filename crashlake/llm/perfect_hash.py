"""A minimal perfect hash over 128-bit keys (two 64-bit halves), built and probed with numpy.

Keys are thrown onto a bit array; those that land alone own their bit, and
the others go on to the next level. A key's number is the count of owned bits
before its own, so n keys get the numbers 0 to n - 1 at a few bits a key.
"""

from __future__ import annotations

import numpy as np

#: Bits a key on each level.
ROOM = 2
LEVELS = 64


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Each key's bit on a level. ``keys`` has a column for each half."""
    mixed = (keys[:, 0] * np.uint64(2 * level + 1)) ^ keys[:, 1] ^ np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of owned bits for distinct keys, an array of two columns."""
    levels = []
    while len(keys):
        if len(levels) == LEVELS:
            raise ValueError("keys repeat")
        size = len(keys) * ROOM + 1
        places = _places(keys, len(levels), size)
        alone = np.bincount(places, minlength=size) == 1
        levels.append(np.packbits(alone))
        keys = keys[~alone[places]]
    return levels


class PerfectHash:
    def __init__(self, levels: list[np.ndarray], n_keys: int):
        self.levels, left, before = [], n_keys, 0
        for bits in levels:
            size = left * ROOM + 1
            owned = np.unpackbits(bits, count=size).astype(bool)
            numbers = np.cumsum(owned) + (before - 1)
            self.levels.append((size, owned, numbers))
            left -= int(owned.sum())
            before = n_keys - left

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for a key that was not built in, any number or -1."""
        out = np.full(len(keys), -1, np.int64)
        rest = np.arange(len(keys))
        for level, (size, owned, numbers) in enumerate(self.levels):
            places = _places(keys[rest], level, size)
            here = owned[places]
            out[rest[here]] = numbers[places[here]]
            rest = rest[~here]
        return out
