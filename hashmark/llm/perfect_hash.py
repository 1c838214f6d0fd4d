"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho, Dietzfelbinger, 2009).

Keys are hashed into as many buckets as there are keys. A multi-key bucket stores the seed of a second hash
that maps all its keys to free slots; a single-key bucket stores its slot directly. Every slot is filled.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hashmark.llm.arrays import flatten_bytes, hash_ranges, mix64
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)


class PerfectHash:
    """A static, single-probe map from distinct, non-null byte strings or 64-bit integers to non-negative values."""

    def __init__(self, keys: pa.Array, values: np.ndarray):
        hashes = _hash_keys(keys)
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        # Seeds are stored as is; a single-key bucket stores the bitwise complement of its slot.
        self.displacements = np.zeros(len(keys), np.int64)
        buckets = self._reduce(hashes)
        order = np.argsort(buckets)
        sizes = np.bincount(buckets)[buckets[order]]
        is_free = np.ones(len(keys), bool)
        for size in range(sizes.max(), 1, -1):
            self._place(hashes[order[sizes == size]].reshape(-1, size), is_free)
        self.displacements[buckets[order[sizes == 1]]] = ~np.flatnonzero(is_free)

        slot_order = np.argsort(self.slots(keys))
        self.keys = keys.take(slot_order)
        self.values = values[slot_order]

    def slots(self, keys: pa.Array) -> np.ndarray:
        """Return a unique slot for each known key and an arbitrary slot for unknown keys."""
        hashes = _hash_keys(keys)
        displacements = self.displacements[self._reduce(hashes)]
        return np.where(
            displacements < 0,
            ~displacements,
            self._reduce(mix64(hashes + displacements.astype(np.uint64))),
        )

    def lookup(self, keys: pa.Array) -> np.ndarray:
        """Return the value for each key, or -1 if the key is not in the map."""
        slots = self.slots(keys)
        return np.where(
            pc.equal(self.keys.take(slots), keys).to_numpy(zero_copy_only=False),
            self.values[slots],
            -1,
        )

    def _place(self, buckets: np.ndarray, is_free: np.ndarray) -> None:
        """Try successive seeds on all pending buckets, placing those whose slots don't collide with an earlier key."""
        seeds = count(1)
        while len(buckets):
            seed = next(seeds)
            slots = self._reduce(mix64(buckets + seed))
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            is_placed = (is_first_occurrence & is_free[slots]).all(axis=1)
            is_free[slots[is_placed]] = False
            self.displacements[self._reduce(buckets[is_placed, 0])] = seed
            buckets = buckets[~is_placed]

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self.displacements)).astype(np.int64)


def _hash_keys(keys: pa.Array) -> np.ndarray:
    if pa.types.is_int64(keys.type):
        return mix64(keys.to_numpy().view(np.uint64))
    data, offsets = flatten_bytes(keys)
    return hash_ranges(data, offsets[:-1], offsets[1:])
