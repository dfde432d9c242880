"""Contexts that are too numerous to broadcast, sharded by context.

The trunk is the broadcast tree of frequent contexts, and a token's stem is its longest context in
the trunk. A branch is a context one token longer than its stem, plus all contexts that have it as a
suffix. Each shard stores whole branches and their words' costs in the stem, so it can compute
locally how a branch changes a token's probability. Frequent contexts are in the trunk, so no branch
is a hot key. Words and contexts are both identified by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from searchlens.llm.batches import (
    Record,
    extend_hash,
    lengths_to_offsets,
    find_run_starts,
)
from searchlens.llm.codebook import Codebook
from searchlens.llm.context_tree import ROOT, ContextTree, Tokens
from searchlens.llm.lookups import HashIndex, factorize_keys
from searchlens.llm.word_shards import (
    WordNodeCounts,
    factorize_pairs,
    stable_argsort,
    downcast,
    pack,
    pack_runs,
    encode_pair_keys,
    invert_permutation,
    decode_pair_keys,
    count_by_key,
    unpack,
)

# A cost is a log10 probability in the trunk, quantized to an integer multiple of this unit.
LOG_UNIT = -(2.0**-26)

CODED_WORDS = [("codes", pa.binary()), ("uncoded", pa.binary())]
WINDOWS = pa.schema(
    [
        ("shard", pa.int64()),
        *CODED_WORDS,
        ("stems", pa.binary()),
        ("reach", pa.binary()),
    ]
)
_ARRAYS = ("depth", "context", "parent", "stems", "runs", "nodes", "counts", "costs")
BRANCHES = pa.schema(
    [("shard", pa.int64()), *CODED_WORDS, *((name, pa.binary()) for name in _ARRAYS)]
)

SmoothingFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class Windows(NamedTuple):
    """Each token's stem and a column of ``codes``: its word, then the words before the stem.

    A code is an index into ``hashes``, or zero if the context extends no further back. The tokens
    of record ``i`` span ``offsets[i]:offsets[i + 1]``.
    """

    stems: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def words(self, positions: np.ndarray) -> np.ndarray:
        return self.hashes.take(self.codes[0][positions])

    def branches(self, trunk: ContextTree) -> np.ndarray:
        """Return, for each token, the context that is one word longer than its stem."""
        return extend_hash(trunk.context[self.stems], self.hashes.take(self.codes[1]))

    def deepen(
        self, positions: np.ndarray, suffixes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend contexts to ``depth`` words beyond the stem.

        Returns the indices into ``positions`` that have such a context, and those contexts.
        """
        if depth == len(self.codes):
            return positions[:0], suffixes[:0]
        codes = self.codes[depth][positions]
        extendable = np.flatnonzero(codes != 0)
        return extendable, extend_hash(
            suffixes[extendable], self.hashes.take(codes[extendable])
        )


@dataclass(frozen=True)
class Routing:
    """Routes tokens to the shard that holds their branch.

    Words in ``codebook`` are serialized as compact codes, and all others as hashes. Each record
    sorts its tokens by the number of words before their stem, descending. Every row of its codes
    is therefore filled from the start, and ``reach`` stores the filled length of each row.
    """

    trunk: ContextTree
    max_depth: int
    shards: int
    codebook: Codebook

    def deal(
        self,
        tokens: Tokens,
        stems: np.ndarray,
        codes: np.ndarray,
        text_ids: np.ndarray,
        skip_mask: np.ndarray | bool = False,
    ) -> list[Record]:
        """Partition tokens and their ``text_ids`` into one record per non-empty shard.

        Tokens in ``skip_mask``, or whose whole context is in the trunk, go to a final bucket that
        is not emitted.
        """
        num_rows = self.max_depth + 1
        node_depths = downcast(self.trunk.depth)
        stem_depth = node_depths.take(stems)
        width = np.minimum(tokens.position + 1, self.max_depth) - stem_depth
        preceding = np.arange(-1, len(tokens) - 1) - stem_depth
        preceding = tokens.hashes.astype(np.uint32).take(preceding, mode="wrap")
        shard = (
            extend_hash(self.trunk.context, 0).astype(np.uint32).take(stems) + preceding
        )
        shard -= shard // self.shards * self.shards
        bucket = shard.view(np.int32) * num_rows + (self.max_depth - width)
        bucket[(width == 0) | skip_mask] = self.shards * num_rows
        bucket_sizes = np.bincount(bucket, minlength=self.shards * num_rows + 1)[:-1]
        row_lengths = (
            bucket_sizes.reshape(self.shards, num_rows)
            .cumsum(axis=1)[:, ::-1]
            .astype("<i8")
        )
        positions = stable_argsort(bucket)
        offsets = lengths_to_offsets(row_lengths[:, 0])
        # Every shard does random reads from these arrays, so downcast them for cache efficiency.
        codes = downcast(codes)
        stems = downcast(stems)
        records = []
        for shard_id in np.flatnonzero(row_lengths[:, 0]):
            shard_positions = positions[offsets[shard_id] : offsets[shard_id + 1]]
            shard_stems, shard_row_lengths = (
                stems.take(shard_positions),
                row_lengths[shard_id],
            )
            stem_starts = shard_positions - node_depths.take(shard_stems)
            history = (
                stem_starts[: shard_row_lengths[row]] - row
                for row in range(1, num_rows)
            )
            window = np.concatenate([shard_positions, *history])
            shard_codes = codes.take(window)
            uncoded = tokens.hashes[window[np.flatnonzero(shard_codes == 0)]]
            record = {
                "shard": shard_id,
                "stems": pack(shard_stems),
                "reach": shard_row_lengths.tobytes(),
            }
            record["texts"] = pack_runs(text_ids.take(shard_positions))
            records.append(record | _pack_coded_words(shard_codes, uncoded))
        return records

    def windows(self, records: Iterable[Record]) -> Windows:
        records = list(records)
        offsets = lengths_to_offsets([tokens_in(record) for record in records])
        codes = np.zeros((self.max_depth + 1, offsets[-1]), np.int32)
        hashes = [self.codebook.hashes]
        next_code = len(self.codebook.hashes)
        for start, record in zip(offsets, records):
            record_codes = unpack(record["codes"], np.int32)
            uncoded = np.frombuffer(record["uncoded"], "<i8")
            record_codes[np.flatnonzero(record_codes == 0)] = np.arange(
                next_code, next_code + len(uncoded)
            )
            hashes.append(uncoded)
            next_code += len(uncoded)
            for row, length in zip(codes, np.frombuffer(record["reach"], "<i8")):
                row[start : start + length], record_codes = (
                    record_codes[:length],
                    record_codes[length:],
                )
        stems = np.concatenate([unpack(record["stems"]) for record in records])
        return Windows(stems, codes, np.concatenate(hashes), offsets)

    def encode(self, words: np.ndarray) -> Record:
        codes = self.codebook.codes_of(words)
        return _pack_coded_words(codes, words[codes == 0])

    def decode(self, record: Record) -> np.ndarray:
        codes = unpack(record["codes"])
        words = self.codebook.hashes[codes]
        words[codes == 0] = np.frombuffer(record["uncoded"], "<i8")
        return words


@dataclass(frozen=True)
class Branches:
    """One shard's contexts, with their stems and next-word counts.

    The root of ``tree`` represents all stems, so depths are relative to the trunk. Words are sorted
    by word shard, and depth-1 nodes by stem. After pruning, ``costs`` holds the cost of each of the
    ``stem_pairs``.
    """

    tree: ContextTree
    stems: np.ndarray
    counts: WordNodeCounts
    costs: np.ndarray

    @classmethod
    def grow(
        cls, windows: Windows, trunk: ContextTree, min_count: int, num_word_shards: int
    ) -> tuple[Branches, list[np.ndarray]]:
        """Count the next words of every context that occurs at least ``min_count`` times.

        Also returns, per record, each token's entry in its longest such context, or ``NOT_FOUND``.
        """
        key_ids, unique_indices = factorize_keys(windows.hashes)
        shard_order = stable_argsort(windows.hashes[unique_indices] % num_word_shards)
        words = windows.hashes[unique_indices[shard_order]]
        code_to_word = invert_permutation(shard_order).astype(np.int32).take(key_ids)
        positions = np.arange(len(windows.stems))
        suffixes = windows.stems
        nodes = np.zeros((4, 1), np.int64)
        keys = []
        deepest_nodes = np.full(len(positions), ROOT, np.int32)
        for depth in range(1, len(windows.codes)):
            codes = windows.codes[depth]
            if depth > 1:
                has_context = (codes := codes.take(positions)) != 0
                positions = positions[has_context]
                suffixes = suffixes[has_context]
                codes = codes[has_context]
            pairs, pair_counts, pair_ids = factorize_pairs(
                suffixes, code_to_word.take(codes)
            )
            frequent = np.flatnonzero(pair_counts >= min_count)
            suffix, preceding_word = decode_pair_keys(pairs[frequent])
            if depth == 1:
                context = trunk.context[suffix]
                parent = np.full_like(suffix, ROOT)
                stem = suffix
            else:
                context = nodes[1, suffix]
                parent = suffix
                stem = nodes[3, suffix]
            pair_to_node = np.full(len(pairs), ROOT, np.int32)
            pair_to_node[frequent] = nodes.shape[1] + np.arange(len(frequent))
            new_nodes = (
                np.full_like(suffix, depth),
                extend_hash(context, words[preceding_word]),
                parent,
                stem,
            )
            nodes = np.hstack([nodes, new_nodes])
            node = pair_to_node.take(pair_ids)
            matched = np.flatnonzero(node != ROOT)
            positions = positions.take(matched)
            suffixes = node.take(matched).astype(np.int64)
            word = code_to_word.take(windows.codes[0].take(positions)).astype(np.int64)
            keys.append(encode_pair_keys(word, suffixes))
            deepest_nodes[positions] = suffixes
            del pairs, pair_counts, pair_ids, node, matched, word
        counts = WordNodeCounts(words, *count_by_key(np.concatenate(keys)))
        entries = []
        for start, end in pairwise(windows.offsets):
            word = code_to_word.take(windows.codes[0, start:end]).astype(np.int64)
            entries.append(
                counts.place_of(word, deepest_nodes[start:end]).astype(np.int32)
            )
        return (
            cls(ContextTree(*nodes[:3]), nodes[3], counts, np.empty(0, np.int64)),
            entries,
        )

    @classmethod
    def read(cls, record: Record, routing: Routing) -> Branches:
        *tree_arrays, stems, run_lengths, nodes, counts, costs = (
            unpack(record[name]) for name in _ARRAYS
        )
        counts = WordNodeCounts.of_runs(
            routing.decode(record), run_lengths, nodes, counts
        )
        return cls(ContextTree(*tree_arrays), stems, counts, costs)

    def record(self, shard: int, routing: Routing) -> Record:
        tree, counts = self.tree, self.counts
        run_lengths = np.bincount(counts.word, minlength=len(counts.words))
        entries = run_lengths[run_lengths > 0], counts.node, counts.counts
        arrays = [
            *map(pack, (tree.depth, tree.context, tree.parent, self.stems, *entries))
        ]
        arrays.append(pack(self.costs, noisy=3))
        words = routing.encode(counts.words[run_lengths > 0])
        return {"shard": shard, **words, **dict(zip(_ARRAYS, arrays))}

    @cached_property
    def stem_pairs(self) -> WordNodeCounts:
        """The distinct (word, stem) pairs, each with the run length of its depth-1 entries."""
        word, node = decode_pair_keys(self.counts.keys.take(self._entries(1)))
        keys = encode_pair_keys(word, self.stems.take(node))
        starts = find_run_starts(keys)
        return WordNodeCounts(
            self.counts.words, keys.take(starts), np.diff(starts, append=len(keys))
        )

    def pruned(
        self,
        stem_probs: np.ndarray,
        costs: np.ndarray,
        smoothing_fn: SmoothingFn,
        min_divergence: float,
    ) -> Branches:
        """Keep only the contexts that diverge from their suffix, along with their suffixes.

        For each of the ``stem_pairs``, ``stem_probs`` holds its leave-one-out probability and
        ``costs`` holds its cost computed from all tokens.
        """
        tree, counts, (token_counts, type_counts) = self.tree, self.counts, self._sizes
        node = counts.node
        run_lengths = self.stem_pairs.counts
        probs = np.empty(len(node))
        divergence = np.zeros(len(tree))
        for depth in tree.depths:
            entries = self._entries(depth)
            entry_nodes = node.take(entries)
            count = counts.counts.take(entries)
            if depth == 1:
                suffix_probs = np.repeat(stem_probs, run_lengths)
            else:
                suffix_probs = probs[counts.places_in_suffix(entries, tree)]
            sizes = token_counts.take(entry_nodes) - 1, type_counts.take(
                entry_nodes
            ) - (count == 1)
            probs[entries] = entry_probs = smoothing_fn(count - 1, *sizes, suffix_probs)
            divergence += np.bincount(
                entry_nodes, count * np.log(entry_probs / suffix_probs), len(tree)
            )
        keep_mask = tree.with_suffixes(divergence > min_divergence * token_counts)
        new_node_ids = lengths_to_offsets(keep_mask)
        entries = keep_mask[node]
        retained_per_pair = np.diff(
            lengths_to_offsets(entries[self._entries(1)])[
                lengths_to_offsets(run_lengths)
            ]
        )
        return Branches(
            ContextTree(
                tree.depth[keep_mask],
                tree.context[keep_mask],
                new_node_ids[tree.parent[keep_mask]],
            ),
            self.stems[keep_mask],
            WordNodeCounts(
                counts.words,
                encode_pair_keys(counts.word[entries], new_node_ids[node[entries]]),
                counts.counts[entries],
            ),
            costs[retained_per_pair > 0],
        )

    def gains(
        self, windows: Windows, trunk: ContextTree, smoothing_fn: SmoothingFn
    ) -> np.ndarray:
        """Return each token's log10 probability in its branch minus that in its stem.

        A word unseen in a branch gets a fixed fraction of its stem probability, so its gain does
        not depend on its cost in the stem.
        """
        (token_counts, type_counts), (counts, costs) = self._sizes, self._per_entry
        contexts = windows.branches(trunk)
        prob_ratios = np.ones(len(windows.stems))
        for depth in self.tree.depths:
            node = self.tree.nodes_of(contexts)
            matched = np.flatnonzero(node > ROOT)
            node = node[matched]
            if depth == 1:
                positions = matched
                word = self._words.find(windows.words(matched))
                entry = self.counts.place_of(word, node)
                probs = stem_probs = _costs_to_probabilities(costs.take(entry))
            else:
                indices = extendable[matched]
                positions = positions[indices]
                word = word[indices]
                probs = probs[indices]
                stem_probs = stem_probs[indices]
                entry = self.counts.place_of(word, node)
            probs = smoothing_fn(
                counts.take(entry),
                token_counts.take(node),
                type_counts.take(node),
                probs,
            )
            prob_ratios[positions] = probs / stem_probs
            extendable, contexts = windows.deepen(
                positions, contexts[matched], depth + 1
            )
        return np.log10(prob_ratios)

    def entry_gains(
        self, keep_mask: np.ndarray, costs: np.ndarray, smoothing_fn: SmoothingFn
    ) -> np.ndarray:
        """Return each entry's log10 gain over its stem, using only the nodes in ``keep_mask``.

        ``costs`` holds the cost of each of the ``stem_pairs``.
        """
        tree, counts, (token_counts, type_counts) = self.tree, self.counts, self._sizes
        probs, stem_probs = np.empty((2, len(counts.keys)))
        for depth in tree.depths:
            entries = self._entries(depth)
            if depth == 1:
                probs[entries] = stem_probs[entries] = np.repeat(
                    _costs_to_probabilities(costs), self.stem_pairs.counts
                )
            else:
                suffix_entries = counts.places_in_suffix(entries, tree)
                probs[entries], stem_probs[entries] = (
                    probs[suffix_entries],
                    stem_probs[suffix_entries],
                )
            entries = entries[keep_mask[counts.node[entries]]]
            node = counts.node[entries]
            probs[entries] = smoothing_fn(
                counts.counts[entries],
                token_counts[node],
                type_counts[node],
                probs[entries],
            )
        return np.log10(probs / stem_probs)

    def _entries(self, depth: int) -> np.ndarray:
        start, end = np.searchsorted(self.tree.depth, [depth, depth + 1])
        return np.flatnonzero((self.counts.node >= start) & (self.counts.node < end))

    @cached_property
    def _per_entry(self) -> tuple[np.ndarray, np.ndarray]:
        """Each entry's count and stem cost (depth 1 only), plus a trailing zero for lookup misses."""
        costs = np.zeros(len(self.counts.keys) + 1, np.int64)
        costs[self._entries(1)] = np.repeat(self.costs, self.stem_pairs.counts)
        return np.append(self.counts.counts, 0), costs

    @cached_property
    def _sizes(self) -> tuple[np.ndarray, np.ndarray]:
        """The token count and the number of distinct next words for each node."""
        node, num_nodes = self.counts.node, len(self.tree)
        return np.bincount(node, self.counts.counts, num_nodes), np.bincount(
            node, minlength=num_nodes
        )

    @cached_property
    def _words(self) -> HashIndex:
        return HashIndex(self.counts.words)


def tokens_in(parcel: Record) -> int:
    return int(np.frombuffer(parcel["reach"], "<i8")[0])


def _costs_to_probabilities(costs: np.ndarray) -> np.ndarray:
    return np.exp(costs * (LOG_UNIT * np.log(10)))


def _pack_coded_words(codes: np.ndarray, uncoded: np.ndarray) -> Record:
    return {"codes": pack(codes, noisy=1), "uncoded": uncoded.astype("<i8").tobytes()}
