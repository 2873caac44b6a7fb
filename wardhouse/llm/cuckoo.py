"""Cuckoo filters, based on Fan et al., "Cuckoo Filter: Practically Better Than Bloom" (2014).

A filter stores 64-bit hashes as 16-bit fingerprints, each in one of two buckets. It has no false
negatives, has a false positive rate of at most 1 in 8,000, and supports deletion.
"""

import random
from collections.abc import Sequence

import numpy as np

from wardhouse.llm.words import lengths_to_offsets

_SLOTS_PER_BUCKET = 4
_FINGERPRINT_DTYPE = np.dtype("<u2")
_BUCKET_BYTES = _SLOTS_PER_BUCKET * _FINGERPRINT_DTYPE.itemsize
_MAX_EVICTIONS = 500


class FilterFullError(Exception):
    """Raised when an insertion finds no free slot. The filter has lost a key and must be rebuilt larger."""


def _fingerprints(hashes: np.ndarray) -> np.ndarray:
    """Return non-zero fingerprints, since zero marks an empty slot."""
    return (hashes >> 40) % 0xFFFF + 1


def _alternate_bucket(bucket, fingerprint, n_buckets):
    """Return a fingerprint's other bucket. The mapping is symmetric because ``n_buckets`` is a power of two."""
    return (bucket ^ (fingerprint * 0x5BD1E995 >> 7 | 1)) % n_buckets


class CuckooFilter:
    """A mutable cuckoo filter."""

    def __init__(self, content: bytes):
        self._buckets = np.frombuffer(bytearray(content), _FINGERPRINT_DTYPE).reshape(
            -1, _SLOTS_PER_BUCKET
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from distinct keys, with a load factor of at most 0.5."""
        n_buckets = 1 << max(3, (2 * len(hashes) // _SLOTS_PER_BUCKET).bit_length())
        while True:
            cuckoo_filter = cls(bytes(n_buckets * _BUCKET_BYTES))
            try:
                cuckoo_filter.insert(hashes)
            except FilterFullError:
                n_buckets *= 2
            else:
                return cuckoo_filter

    def __bytes__(self) -> bytes:
        return self._buckets.tobytes()

    def _entries(self, hashes: np.ndarray):
        return zip(
            (hashes % len(self._buckets)).tolist(), _fingerprints(hashes).tolist()
        )

    def _swap(self, bucket: int, fingerprint: int, old: int, new: int) -> bool:
        """Replace one occurrence of ``old`` in either of a fingerprint's buckets and return whether it was found."""
        for slots in (
            self._buckets[bucket],
            self._buckets[_alternate_bucket(bucket, fingerprint, len(self._buckets))],
        ):
            values = slots.tolist()
            if old in values:
                slots[values.index(old)] = new
                return True
        return False

    def insert(self, hashes: np.ndarray) -> None:
        """Add keys that are not yet present."""
        rng = random.Random(0)
        for bucket, fingerprint in self._entries(hashes):
            for _ in range(_MAX_EVICTIONS):
                if self._swap(bucket, fingerprint, 0, fingerprint):
                    break
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                self._buckets[bucket, slot], fingerprint = fingerprint, int(
                    self._buckets[bucket, slot]
                )
                bucket = _alternate_bucket(bucket, fingerprint, len(self._buckets))
            else:
                raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Remove keys known to be present. Deleting an absent key may remove a colliding key's fingerprint."""
        for bucket, fingerprint in self._entries(hashes):
            if not self._swap(bucket, fingerprint, fingerprint, 0):
                raise KeyError("The filter does not hold a key that was to be deleted")


class FilterShards:
    """Several filters concatenated into one array for vectorised lookups across shards."""

    def __init__(self, contents: Sequence[bytes | None]):
        contents = [content or bytes(_BUCKET_BYTES) for content in contents]
        self._buckets = np.frombuffer(b"".join(contents), _FINGERPRINT_DTYPE).reshape(
            -1, _SLOTS_PER_BUCKET
        )
        self._bounds = lengths_to_offsets(
            [len(content) // _BUCKET_BYTES for content in contents]
        )

    def contains(self, shards: np.ndarray | int, hashes: np.ndarray) -> np.ndarray:
        """Return whether each key may be present in its shard."""
        offsets = self._bounds[shards]
        n_buckets = self._bounds[shards + 1] - self._bounds[shards]
        buckets = hashes % n_buckets
        fingerprints = _fingerprints(hashes)
        alternate_buckets = _alternate_bucket(buckets, fingerprints, n_buckets)
        slots = np.hstack(
            [
                self._buckets[offsets + buckets],
                self._buckets[offsets + alternate_buckets],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)
