"""Vectorized hash-based grouping and lookup of integer keys within a task.

A key is one or more columns of 64-bit integers. Keys are hashed to slots, and colliding keys are
rehashed in another pass. Full keys are compared, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np

NOT_FOUND = -1

# Sized so that the arrays for one block of keys fit in the CPU cache.
_BLOCK_KEYS = 1 << 15


def find_representative_indices(*keys: np.ndarray, attempt: int = 0) -> np.ndarray:
    """Map each key to the index of one representative occurrence, shared by all equal keys."""
    indices = np.arange(len(keys[0]), dtype=np.int32)
    slots, table = _hash_to_slots(keys, len(indices) // 2, attempt, indices)
    rep_indices = table.take(slots).astype(np.int64)
    collided = np.flatnonzero(_keys_differ(keys, rep_indices, keys))
    if len(collided):
        rep_indices[collided] = collided[
            find_representative_indices(
                *_take_keys(keys, collided), attempt=attempt + 1
            )
        ]
    return rep_indices


def factorize_keys(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense integer code for each key and a representative index for each code."""
    rep_indices = find_representative_indices(*keys)
    codes = np.arange(len(rep_indices))
    unique_indices = np.flatnonzero(rep_indices == codes)
    codes[unique_indices] = np.arange(len(unique_indices))
    return codes.take(rep_indices), unique_indices


class HashIndex:
    """Hash index from keys to their row indices. Earlier keys win collisions and need fewer probes.

    Each slot stores the index of its first key shifted left by one; the low bit flags a collision.
    """

    def __init__(self, *keys: np.ndarray) -> None:
        self._keys = list(map(np.ascontiguousarray, keys))
        self._tables = []
        keys = [column[::-1] for column in keys]
        entries = np.arange(2 * len(keys[0]) - 2, -1, -2, dtype=np.int32)
        while len(entries):
            attempt = len(self._tables)
            slots, table = _hash_to_slots(
                keys, len(entries) * (2 + 2 * attempt), attempt, entries
            )
            stored = table.take(slots)
            collided = np.flatnonzero(stored != entries)
            collided = collided[
                _keys_differ(
                    self._keys, stored[collided] >> 1, _take_keys(keys, collided)
                )
            ]
            table[slots[collided]] = stored[collided] | 1
            keys, entries = _take_keys(keys, collided), entries[collided]
            self._tables.append(table)

    def find(self, *keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or ``NOT_FOUND`` if it is missing."""
        if not self._tables:
            return np.full(len(keys[0]), NOT_FOUND)
        return self._find(keys, 0)

    def _find(self, keys: Sequence[np.ndarray], attempt: int) -> np.ndarray:
        table = self._tables[attempt]
        indices = np.empty(len(keys[0]), np.int64)
        needs_retry = np.empty(len(keys[0]), bool)
        for start in range(0, len(indices), _BLOCK_KEYS):
            block = slice(start, start + _BLOCK_KEYS)
            block_indices = indices[block]
            block_keys = [column[block] for column in keys]
            entries = table.take(_slots(block_keys, len(table), attempt), mode="wrap")
            block_indices[:] = entries >> 1
            mismatched = _keys_differ(self._keys, block_indices, block_keys).view(
                np.int8
            )
            block_indices |= NOT_FOUND * mismatched
            needs_retry[block] = entries.astype(np.int8) & mismatched
        (retry_rows,) = needs_retry.nonzero()
        if len(retry_rows):
            indices[retry_rows] = self._find(_take_keys(keys, retry_rows), attempt + 1)
        return indices


def _hash_to_slots(
    keys: Sequence[np.ndarray], min_slots: int, attempt: int, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's slot and a table of the last entry written to each slot (zero if empty)."""
    table = np.zeros(1 << max(min_slots.bit_length(), 14), np.int32)
    slots = _slots(keys, len(table), attempt)
    table[slots] = entries
    return slots, table


def _slots(keys: Sequence[np.ndarray], table_size: int, attempt: int) -> np.ndarray:
    multiplier = np.uint64(pow(0x9E3779B97F4A7C15, attempt + 1, 1 << 64))
    hashes = keys[0].view(np.uint64) * multiplier
    for column in keys[1:]:
        hashes ^= hashes >> 32
        hashes += column.view(np.uint64)
        hashes *= multiplier
    hashes >>= 65 - table_size.bit_length()
    return hashes.view(np.int64)


def _keys_differ(
    stored_keys: Sequence[np.ndarray], indices: np.ndarray, keys: Sequence[np.ndarray]
) -> np.ndarray:
    return reduce(
        np.logical_or, map(np.not_equal, _take_keys(stored_keys, indices), keys)
    )


def _take_keys(keys: Sequence[np.ndarray], indices: np.ndarray) -> list[np.ndarray]:
    return [column[indices] for column in keys]
