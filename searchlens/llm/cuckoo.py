"""A cuckoo filter over 64-bit digests (Fan et al., "Cuckoo Filter", 2014)."""

from __future__ import annotations

from array import array
from collections.abc import Collection
from random import Random

import xxhash

SLOTS_PER_BUCKET = 4
MAX_EVICTIONS = 200

_EMPTY = 0
_INITIAL_BUCKETS = 64
_SLOT_BYTES = 2


class CuckooFilter:
    """Stores a 16-bit fingerprint of each digest in one of two candidate buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: bytes | None = None) -> None:
        self._slots = array(
            "H", slots or bytes(_INITIAL_BUCKETS * SLOTS_PER_BUCKET * _SLOT_BYTES)
        )

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: int) -> bool:
        fingerprint, bucket = self._locate(digest)
        return fingerprint in self._tags(bucket) or fingerprint in self._tags(
            self._other(bucket, fingerprint)
        )

    def insert(self, digest: int, all_digests: Collection[int]) -> None:
        """Insert a new digest. ``all_digests`` must hold every current member, including this one.

        A fingerprint alone cannot be rehashed into a larger table, so on overflow the table is
        doubled and rebuilt from ``all_digests``.
        """
        inserted = self._place(digest)
        while not inserted:
            self._slots = array("H", bytes(2 * len(self._slots) * _SLOT_BYTES))
            inserted = all(map(self._place, all_digests))

    def delete(self, digest: int) -> None:
        """Remove a current member. Deleting a non-member could remove a colliding fingerprint."""
        fingerprint, bucket = self._locate(digest)
        if not (
            self._swap(bucket, fingerprint, _EMPTY)
            or self._swap(self._other(bucket, fingerprint), fingerprint, _EMPTY)
        ):
            raise KeyError(digest)

    def _place(self, digest: int) -> bool:
        fingerprint, bucket = self._locate(digest)
        if self._swap(bucket, _EMPTY, fingerprint) or self._swap(
            self._other(bucket, fingerprint), _EMPTY, fingerprint
        ):
            return True
        rng = Random(digest)
        for _ in range(MAX_EVICTIONS):
            slot = bucket * SLOTS_PER_BUCKET + rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            bucket = self._other(bucket, fingerprint)
            if self._swap(bucket, _EMPTY, fingerprint):
                return True
        return False

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        fingerprints = self._tags(bucket)
        if old in fingerprints:
            self._slots[bucket * SLOTS_PER_BUCKET + fingerprints.index(old)] = new
        return old in fingerprints

    def _tags(self, bucket: int) -> array:
        return self._slots[bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET]

    def _locate(self, digest: int) -> tuple[int, int]:
        hashed = _hash_int64(digest)
        return (hashed >> 48) or 1, hashed % self._nests

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ _hash_int64(fingerprint)) % self._nests

    @property
    def _nests(self) -> int:
        return len(self._slots) // SLOTS_PER_BUCKET


def _hash_int64(value: int) -> int:
    return xxhash.xxh3_64_intdigest(value.to_bytes(8, "little", signed=True))
