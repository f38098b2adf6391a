"""A vectorized cuckoo filter for arrays of 64-bit keys.

Based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom". Keys must be uniformly
distributed. Each is stored as a 16-bit fingerprint in one of two candidate buckets. There are no
false negatives, and the false positive rate is about 1 in 8,000.
"""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 100

_EMPTY_SLOT = 0
_SLOT_TYPE = "<u2"


class CuckooFilter:
    """A probabilistic multiset that allows false positives. The bucket count is a power of two."""

    def __init__(self, num_buckets: int = 16) -> None:
        self._slots = np.zeros((num_buckets, SLOTS_PER_BUCKET), _SLOT_TYPE)

    @classmethod
    def holding(cls, keys: np.ndarray, num_buckets: int) -> CuckooFilter:
        """Build a filter from `keys`, doubling `num_buckets` until they all fit."""
        if np.unique(keys, return_counts=True)[1].max(initial=0) > 2 * SLOTS_PER_BUCKET:
            raise ValueError(
                f"No filter holds one key more than {2 * SLOTS_PER_BUCKET} times."
            )
        while not (cuckoo_filter := cls(num_buckets)).insert(keys):
            num_buckets *= 2
        return cuckoo_filter

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Deserialize a filter from the output of `to_bytes`."""
        cuckoo_filter = cls(0)
        cuckoo_filter._slots = (
            np.frombuffer(data, _SLOT_TYPE).reshape(-1, SLOTS_PER_BUCKET).copy()
        )
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        """Serialize the filter using two bytes per slot."""
        return self._slots.tobytes()

    @property
    def buckets(self) -> int:
        """The number of buckets."""
        return len(self._slots)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return whether each key's fingerprint is in one of its candidate buckets."""
        return self._find(keys) >= 0

    def insert(self, keys: np.ndarray) -> bool:
        """Insert keys, returning False on overflow.

        Overflow loses fingerprints, so the filter must then be rebuilt. In each iteration a bucket
        accepts one fingerprint, evicting another if it is full. Evicted and unplaced fingerprints
        are retried in their alternate bucket.
        """
        if len(keys) > self._slots.size:
            return False
        fingerprints = _compute_fingerprints(keys)
        bucket_ids = keys % self.buckets
        rng = np.random.default_rng(0)
        for _ in range(MAX_EVICTIONS):
            if not len(fingerprints):
                break
            buckets, first_indices = np.unique(bucket_ids, return_index=True)
            is_empty = self._slots[buckets] == _EMPTY_SLOT
            eviction_slots = rng.integers(SLOTS_PER_BUCKET, size=len(buckets))
            slots = np.where(
                is_empty.any(axis=1), is_empty.argmax(axis=1), eviction_slots
            )
            fingerprints[first_indices], self._slots[buckets, slots] = (
                self._slots[buckets, slots],
                fingerprints[first_indices],
            )
            is_pending = fingerprints != _EMPTY_SLOT
            fingerprints, bucket_ids = (
                fingerprints[is_pending],
                self._other_homes(bucket_ids, fingerprints)[is_pending],
            )
        return not len(fingerprints)

    def delete(self, keys: np.ndarray) -> None:
        """Delete keys known to be present. An absent key could remove another key's fingerprint."""
        while len(keys):
            slot_indices, key_indices = np.unique(self._find(keys), return_index=True)
            if slot_indices[0] < 0:
                raise KeyError(keys[key_indices[0]])
            self._slots.flat[slot_indices] = _EMPTY_SLOT
            keys = np.delete(keys, key_indices)

    def _other_homes(
        self, bucket_ids: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        return (bucket_ids ^ fingerprints.astype(np.int64) * 0x5BD1E995) % self.buckets

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Return the flat index of a slot containing each key's fingerprint, or -1 if absent."""
        fingerprints = _compute_fingerprints(keys)
        primary_ids = keys % self.buckets
        bucket_ids = np.stack(
            [primary_ids, self._other_homes(primary_ids, fingerprints)], axis=1
        )
        slot_indices = bucket_ids[:, :, None] * SLOTS_PER_BUCKET + np.arange(
            SLOTS_PER_BUCKET
        )
        return np.where(
            self._slots[bucket_ids] == fingerprints[:, None, None], slot_indices, -1
        ).max(axis=(1, 2))


def _compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    return np.maximum(keys >> 48 & 0xFFFF, 1).astype(_SLOT_TYPE)
