"""A minimal perfect hash from byte strings to integers, built with the hash-and-displace algorithm."""

from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskmill.llm.arrays import lengths_to_offsets, run_starts
from deskmill.llm.words import hash_slices, mix64

MISSING = -1

_KEYS_PER_BUCKET = 2
_SEEDS_PER_TRY = 64


def _hash(keys: list[bytes]) -> np.ndarray:
    offsets = lengths_to_offsets([len(key) for key in keys])
    return hash_slices(b"".join(keys), offsets[:-1], offsets[1:])


class PerfectHash:
    """A static hash table that stores ``n`` keys in exactly ``n`` slots.

    Keys are hashed into small buckets. In descending order of size, each bucket is assigned a seed that maps its keys
    to free slots. A single-key bucket instead stores the bitwise complement of a remaining slot's index.
    """

    def __init__(self, mapping: Mapping[bytes, int]):
        keys = list(mapping)
        hashes = _hash(keys)
        if not run_starts(np.sort(hashes)).all():
            raise ValueError("two keys have the same 64-bit hash")
        self._size = len(keys)
        self._seeds = np.zeros(len(keys) // _KEYS_PER_BUCKET + 1, np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(self._seeds))
        grouped_hashes = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        is_free = np.ones(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._seeds[bucket] = self._occupy(
                grouped_hashes[offsets[bucket] : offsets[bucket + 1]], is_free
            )
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(is_free)

        slot_order = np.argsort(self.slots(keys))
        self._keys = pa.array(keys, pa.large_binary()).take(slot_order)
        self._values = np.array(list(mapping.values()), np.int32)[slot_order]

    def slots(self, keys: list[bytes]) -> np.ndarray:
        """Return the slot that each key maps to, whether or not the key is present."""
        hashes = _hash(keys)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, self._displace(hashes, seeds))

    def look_up(self, keys: list[bytes]) -> np.ndarray:
        """Return each key's value, or ``MISSING`` if its slot holds a different key."""
        slots = self.slots(keys)
        is_present = pc.equal(self._keys.take(slots), pa.array(keys, pa.large_binary()))
        return np.where(
            is_present.to_numpy(zero_copy_only=False), self._values[slots], MISSING
        )

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)

    def _displace(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % self._size).astype(np.int64)

    def _occupy(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Return the first seed that maps a bucket's hashes to distinct free slots, and mark those slots as used."""
        for start_seed in count(0, _SEEDS_PER_TRY):
            slots = np.sort(
                self._displace(
                    hashes, np.arange(start_seed, start_seed + _SEEDS_PER_TRY)[:, None]
                )
            )
            is_valid_seed = is_free[slots].all(axis=1) & (
                slots[:, 1:] != slots[:, :-1]
            ).all(axis=1)
            if is_valid_seed.any():
                is_free[slots[is_valid_seed.argmax()]] = False
                return start_seed + int(is_valid_seed.argmax())
