"""Partition tokens into shards by word, and store each shard's counts.

A shard holds the counts of its words after every frequent context, so it can score them in those
contexts without reading other shards. Shuffling one row per token would take several times the size
of the text, so each batch of texts sends a single payload of compressed arrays to each shard, with
every word key stored once.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from searchlens.llm.batches import Record, lengths_to_offsets, find_run_starts
from searchlens.llm.context_tree import ROOT, ContextTree, Tokens
from searchlens.llm.lookups import NOT_FOUND, HashIndex, factorize_keys

COUNTS_SCHEMA = pa.schema(
    [
        ("slot", pa.int64()),
        *((name, pa.binary()) for name in ("words", "runs", "nodes", "counts")),
    ]
)

_NODE_BITS = 32
_NODE_MASK = (1 << _NODE_BITS) - 1
_MERGE_THRESHOLD = 1 << 21

# Header fields: the number of byte planes and the number of bytes stored uncompressed.
_HEADER_FORMAT = "<BI"


def estimate_shard_count(n_tokens: int) -> int:
    """Return about 50 shards for 100 million tokens and 500 for ten billion, capped at 8,192.

    The number of distinct entries grows much more slowly than the token count, and every batch
    sends a payload to every shard. With more shards, per-payload overhead would quickly dominate.
    """
    return min(math.isqrt(n_tokens >> 15) + 1, 1 << 13)


@dataclass(frozen=True)
class Sharding:
    """Hash partitioning of words into shards. Shards with very frequent words are replicated.

    A slot identifies one replica of one shard. A shard's first replica uses the shard id as its
    slot. Additional replicas take the subsequent slots; ``extra`` lists their shard ids in order.
    """

    shards: int
    extra: np.ndarray

    @classmethod
    def of(
        cls, n_shards: int, n_tokens: int, word_hashes: np.ndarray, counts: np.ndarray
    ) -> Sharding:
        """Add one replica per average shard's worth of tokens from the given frequent words."""
        hot_shards, inverse = np.unique(word_hashes % n_shards, return_inverse=True)
        token_share = np.bincount(inverse, counts) / max(n_tokens, 1)
        return cls(
            n_shards, np.repeat(hot_shards, (token_share * n_shards).astype(np.int64))
        )

    def shard_of(self, slot: int) -> int:
        return slot if slot < self.shards else self.extra[slot - self.shards]

    def slots_of(self, shard: int) -> list[int]:
        return [
            shard,
            *range(*self.shards + np.searchsorted(self.extra, [shard, shard + 1])),
        ]

    def places_by_slot(
        self, hashes: np.ndarray, salts: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each slot with the indices of its words, in shard order. Salts select replicas."""
        shard_offsets = lengths_to_offsets(
            np.bincount(self.extra, minlength=self.shards) + 1
        )
        shard = hashes - hashes // self.shards * self.shards
        bucket_ids = shard_offsets.take(shard) + salts % np.diff(shard_offsets).astype(
            np.uint32
        ).take(shard)
        slots = stable_argsort(np.append(np.arange(self.shards), self.extra))
        buckets = np.split(
            stable_argsort(bucket_ids), np.bincount(bucket_ids).cumsum()[:-1]
        )
        return (
            (slot, indices) for slot, indices in zip(slots, buckets) if len(indices)
        )

    def deal(
        self, tokens: Tokens, salts: np.ndarray, states: np.ndarray
    ) -> dict[int, WordNodeCounts]:
        """Count (word, state) pairs and partition the counts by slot.

        Each text's salt determines which replica of a shard receives its tokens.
        """
        word_ids, unique_idx = factorize_keys(tokens.hashes, tokens.tails)
        shard = tokens.hashes[unique_idx] % self.shards
        order = stable_argsort(shard)
        group_ids = invert_permutation(order)[word_ids]
        unique_idx = unique_idx[order]
        shard = shard[order]
        extra_offsets = np.searchsorted(self.extra, np.arange(self.shards + 1))
        n_replicas = (np.diff(extra_offsets) + 1).astype(np.uint32)[shard]
        replica = (
            np.repeat(salts.astype(np.uint32), tokens.lengths) % n_replicas[group_ids]
        )
        group_ids += replica * np.int64(len(shard))
        keys, counts = count_by_key(encode_pair_keys(group_ids, states))

        bounds = np.append(find_run_starts(keys >> _NODE_BITS), len(keys))
        replica, word_ids = np.divmod(keys[bounds[:-1]] >> _NODE_BITS, len(shard))
        unique_idx = unique_idx[word_ids]
        shard = shard[word_ids]
        slots = np.where(
            replica == 0, shard, self.shards + extra_offsets[shard] + replica - 1
        )
        words = np.column_stack([tokens.hashes[unique_idx], tokens.tails[unique_idx]])
        counts_by_slot = {}
        for start, end in pairwise([*find_run_starts(slots), len(slots)]):
            run_lengths = np.diff(bounds[start : end + 1])
            slot_slice = slice(bounds[start], bounds[end])
            node_ids = keys[slot_slice] & _NODE_MASK
            counts_by_slot[slots[start]] = WordNodeCounts.of_runs(
                words[start:end], run_lengths, node_ids, counts[slot_slice]
            )
        return counts_by_slot


@dataclass(frozen=True)
class WordNodeCounts:
    """Counts of (word, context node) pairs, sorted by word id and then node id.

    For word shards, ``words`` has one (hash, tail) row per word. For branches it has only hashes.
    """

    words: np.ndarray
    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_runs(
        cls,
        words: np.ndarray,
        run_lengths: np.ndarray,
        node_ids: np.ndarray,
        counts: np.ndarray,
    ) -> WordNodeCounts:
        """Build from entries grouped by word, where ``run_lengths`` is each word's entry count."""
        return cls(
            words,
            np.repeat(encode_pair_keys(np.arange(len(run_lengths)), ROOT), run_lengths)
            | node_ids,
            counts,
        )

    @classmethod
    def read(cls, record: Record) -> WordNodeCounts:
        arrays = (unpack(record[name]) for name in ("runs", "nodes", "counts"))
        return cls.of_runs(unpack_words(record["words"]), *arrays)

    @classmethod
    def merge(cls, parts: Iterable[WordNodeCounts]) -> WordNodeCounts:
        """Merge partial counts incrementally, so memory scales with the output, not the input."""
        buffered, n_pending = [], 0
        for part in parts:
            buffered.append(part)
            n_pending += len(part.keys)
            if n_pending > max(_MERGE_THRESHOLD, len(buffered[0].keys)):
                buffered, n_pending = [cls._added(buffered)], 0
        return buffered[0] if len(buffered) == 1 else cls._added(buffered)

    @classmethod
    def _added(cls, parts: list[WordNodeCounts]) -> WordNodeCounts:
        words = np.concatenate([part.words for part in parts])
        word_ids, unique_idx = factorize_keys(*words.T)
        offsets = lengths_to_offsets([len(part.words) for part in parts])
        keys = [
            encode_pair_keys(word_ids[offset:][part.word], part.node)
            for offset, part in zip(offsets, parts)
        ]
        return cls(
            words.take(unique_idx, axis=0),
            *_sum_by_key(keys, [part.counts for part in parts]),
        )

    def record(self, slot: int) -> Record:
        return {
            "slot": slot,
            "words": pack_words(self.words),
            "runs": pack(np.bincount(self.word)),
            "nodes": pack(self.node),
            "counts": pack(self.counts),
        }

    @cached_property
    def word(self) -> np.ndarray:
        return self.keys >> _NODE_BITS

    @cached_property
    def node(self) -> np.ndarray:
        return self.keys & _NODE_MASK

    @cached_property
    def in_root(self) -> np.ndarray:
        """Each word's count in the empty context, with a trailing zero for word id -1."""
        return np.append(self.counts[np.flatnonzero(self.node == ROOT)], 0)

    def with_suffixes(self, tree: ContextTree) -> WordNodeCounts:
        """Roll up counts from each token's longest context to all of its shorter suffixes."""
        word_ids = self.word
        node_ids = self.node
        level_counts = self.counts
        keys, counts = [self.keys], [level_counts]
        for _ in tree.depths:
            non_root = np.flatnonzero(node_ids != ROOT)
            word_ids = word_ids[non_root]
            node_ids = tree.parent[node_ids[non_root]]
            level_counts = level_counts[non_root]
            keys.append(encode_pair_keys(word_ids, node_ids))
            counts.append(level_counts)
        return WordNodeCounts(self.words, *_sum_by_key(keys, counts))

    def places_in_suffix(self, entry_idx: np.ndarray, tree: ContextTree) -> np.ndarray:
        """For each entry, return the index of the same word's entry in the suffix context."""
        suffixes = tree.parent[self.node[entry_idx]]
        return np.searchsorted(
            self.keys, encode_pair_keys(self.word[entry_idx], suffixes)
        )

    def place_of(self, word_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        return self._lookup.find(encode_pair_keys(word_ids, node_ids))

    def count_of(self, word_ids: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
        """Return the count of each (word, node) pair, or zero for unseen pairs and word id -1."""
        if not len(self.keys):
            return np.zeros(len(word_ids), np.int64)
        entry_idx = self.place_of(word_ids, node_ids)
        return self.counts[entry_idx] * (entry_idx != NOT_FOUND)

    @cached_property
    def _lookup(self) -> HashIndex:
        return HashIndex(self.keys)


def pack(numbers: np.ndarray, noisy: int = 0) -> bytes:
    """Split integers into byte planes and compress them, dropping all-zero high planes.

    The lowest ``noisy`` planes are stored raw, as their entropy is too high to be worth compressing.
    """
    if numbers.dtype.kind != "u":
        numbers = numbers.astype(np.int64, copy=False).view(np.uint64)
    width = max(-(-int(numbers.max(initial=0)).bit_length() // 8), 1)
    numbers = numbers.astype(_get_unsigned_dtype(width), copy=False)
    noisy = min(noisy, width - 1)
    planes = np.empty((width, len(numbers)), np.uint8)
    for byte in range(width):
        planes[byte] = numbers >> 8 * byte
    header = struct.pack(_HEADER_FORMAT, width, noisy * len(numbers))
    return b"".join(
        [header, planes[:noisy].ravel(), zstandard.compress(planes[noisy:].ravel(), 1)]
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    width, n_raw_bytes = struct.unpack_from(_HEADER_FORMAT, packed)
    body = memoryview(packed)[struct.calcsize(_HEADER_FORMAT) :]
    planes = b"".join([body[:n_raw_bytes], zstandard.decompress(body[n_raw_bytes:])])
    planes = np.frombuffer(planes, np.uint8).reshape(width, -1)
    numbers = planes[-1].astype(_get_unsigned_dtype(width))
    for plane in planes[-2::-1]:
        numbers <<= 8
        numbers |= plane
    return numbers.astype(dtype)


def pack_floats(values: np.ndarray) -> bytes:
    return zstandard.compress(values.astype("<f8", copy=False).tobytes(), 1)


def unpack_floats(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), "<f8")


def pack_runs(numbers: np.ndarray) -> bytes:
    """Compress with run-length and zigzag delta encoding. Suits slowly increasing values."""
    starts = find_run_starts(numbers)
    deltas, lengths = runs = np.empty((2, len(starts)), np.int64)
    deltas[:], lengths[:-1], lengths[-1:] = numbers[starts], starts[1:], len(numbers)
    runs[:, 1:] -= runs[:, :-1]
    deltas[:] = deltas << 1 ^ deltas >> 63
    return pack(runs.ravel())


def unpack_runs(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Decode the value and length of each run."""
    deltas, lengths = unpack(packed).reshape(2, -1)
    return np.cumsum(deltas >> 1 ^ -(deltas & 1)), lengths


def pack_words(words: np.ndarray) -> bytes:
    """Serialize the word count, the raw hashes (which are incompressible) and the packed tails."""
    hashes, tails = words.T
    return np.append(len(words), hashes).astype("<i8", copy=False).tobytes() + pack(
        tails
    )


def unpack_words(packed: bytes) -> np.ndarray:
    hashes = np.frombuffer(
        packed, "<i8", int.from_bytes(packed[:8], "little"), offset=8
    )
    return np.column_stack([hashes, unpack(packed[8 + hashes.nbytes :])])


def encode_pair_keys(word_ids: np.ndarray, node_ids: np.ndarray | int) -> np.ndarray:
    return (word_ids << _NODE_BITS) | node_ids


def decode_pair_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> _NODE_BITS, keys & _NODE_MASK


def count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their counts. Sorts ``keys`` in place."""
    keys.sort()
    starts = find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def factorize_pairs(
    word_ids: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pair keys, their counts, and each input pair's key index."""
    keys, order = _sort_pairs(word_ids, node_ids)
    starts = find_run_starts(keys)
    increments, codes = np.zeros((2, len(keys)), np.uint32)
    increments[starts[1:]] = 1
    codes[order] = np.cumsum(increments, dtype=np.uint32)
    return keys[starts], np.diff(starts, append=len(keys)), codes


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort small integers in ascending order, keeping ties in order."""
    index_bits = len(values).bit_length()
    dtype = (
        np.uint32
        if int(values.max(initial=0)).bit_length() + index_bits <= 32
        else np.int64
    )
    packed = values.astype(dtype)
    packed <<= index_bits
    packed |= np.arange(len(values), dtype=dtype)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.astype(np.int64, copy=False)


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation: the position of each index in ``order``."""
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return ranks


def downcast(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _get_unsigned_dtype(width: int) -> str:
    return f"u{1 << (width - 1).bit_length()}"


def _sort_pairs(
    word_ids: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pair keys in ascending order, along with their original indices."""
    word_bits, node_bits = (
        int(ids.max(initial=0)).bit_length() for ids in (word_ids, node_ids)
    )
    index_bits = len(word_ids).bit_length()
    if word_bits + node_bits + index_bits > 63:
        order = np.lexsort([node_ids, word_ids])
        return encode_pair_keys(word_ids, node_ids)[order], order
    # Sorting values with their index packed into the low bits is several times faster than argsort.
    packed = word_ids << node_bits
    order = np.arange(len(word_ids))
    packed |= node_ids
    packed <<= index_bits
    packed |= order
    packed.sort()
    np.bitwise_and(packed, (1 << index_bits) - 1, out=order)
    packed >>= index_bits
    keys = packed >> node_bits
    keys <<= _NODE_BITS
    packed &= (1 << node_bits) - 1
    keys |= packed
    return keys, order


def _sum_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    sorted_keys, order = _sort_pairs(*decode_pair_keys(np.concatenate(keys)))
    starts = find_run_starts(sorted_keys)
    prefix_sums = lengths_to_offsets(np.concatenate(counts)[order])
    return sorted_keys[starts], np.diff(prefix_sums[starts], append=prefix_sums[-1])
