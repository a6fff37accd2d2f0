"""A cuckoo filter over 64-bit hashes (Fan, Andersen, Kaminsky and Mitzenmacher, CoNEXT 2014).

Each key is stored as a 16-bit tag (fingerprint) in one of two four-slot buckets. Either bucket can
be computed from the other and the tag, so tags can be relocated. Unlike a Bloom filter, it supports
deletion. There are no false negatives, and the false positive rate is about 1 in 10,000.
"""

import random

import numpy as np

_SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """The eviction limit was reached. The filter has lost a tag and must be rebuilt from its keys."""


class CuckooFilter:
    def __init__(self, table: bytes):
        self._slots = np.frombuffer(table, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()
        self._mask = len(self._slots) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with capacity for about twice as many."""
        num_buckets = 1 << (2 * len(keys) // _SLOTS_PER_BUCKET).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tags, primary, alternate = self._places(keys)
        slots = np.hstack([self._slots[primary], self._slots[alternate]])
        return (slots == tags[:, None]).any(axis=1)

    def insert(self, keys: np.ndarray) -> None:
        randrange = random.Random(0).randrange
        for tag, primary, bucket in self._places(keys).T.tolist():
            if self._replace(primary, 0, tag):
                continue
            for _ in range(_MAX_EVICTIONS):
                if self._replace(bucket, 0, tag):
                    break
                slot = randrange(_SLOTS_PER_BUCKET)
                tag, self._slots[bucket, slot] = int(self._slots[bucket, slot]), tag
                bucket = self._other_bucket(bucket, tag)
            else:
                raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys. Deleting any other key may remove a stored key's tag."""
        for tag, primary, alternate in self._places(keys).T.tolist():
            if not (self._replace(primary, tag, 0) or self._replace(alternate, tag, 0)):
                raise KeyError("the key is not in the filter")

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's tag and two buckets. Tags are nonzero because 0 marks an empty slot."""
        tags = (keys >> 40) % 0xFFFF + 1
        primary = keys & self._mask
        return np.stack([tags, primary, self._other_bucket(primary, tags)])

    def _other_bucket(
        self, bucket: np.ndarray | int, tag: np.ndarray | int
    ) -> np.ndarray | int:
        return (bucket ^ tag * 0x5BD1E995) & self._mask

    def _replace(self, bucket: int, old_tag: int, new_tag: int) -> bool:
        slots = self._slots[bucket].tolist()
        if old_tag in slots:
            self._slots[bucket, slots.index(old_tag)] = new_tag
        return old_tag in slots
