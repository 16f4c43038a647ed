"""Minimal perfect hash function built from a cascade of bit arrays (BBHash; Limasset et al., 2017).

Each key hashes to one cell of the first level. Cells hit by exactly one key have their bit set, and
colliding keys are rehashed into the next, smaller level. A key's slot is the rank of its bit (the number
of set bits before it), so n keys map one-to-one onto slots 0 to n - 1, using about 3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

from starcast.llm.arrays import hash_to_buckets, rehash

CELLS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash, stored as level sizes and concatenated bit arrays. Each key is a row of uint64 values."""

    levels: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            size = CELLS_PER_KEY * len(keys)
            cells = _hash_to_cell(keys, len(levels), size)
            levels.append(np.bincount(cells, minlength=size) == 1)
            keys = keys[~levels[-1][cells]]
        return cls(
            [len(level) for level in levels],
            np.packbits(np.concatenate([*levels, [False]])).tobytes(),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. A key outside the original key set maps to another key's slot, or to -1."""
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).view(bool)
        rank = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.levels):
            cells = offset + _hash_to_cell(keys[pending], level, size)
            slots[pending[bits[cells]]] = rank[cells[bits[cells]]]
            pending = pending[~bits[cells]]
            offset = offset + size
        return slots


def _hash_to_cell(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for key_column in keys.T:
        hashes = rehash(hashes ^ key_column, level)
    return hash_to_buckets(hashes, size)
