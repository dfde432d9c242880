"""The contexts of a probabilistic suffix tree, and state lookup for tokens.

A context is the sequence of tokens before a position, identified by a 64-bit hash. Its parent is
its suffix, the same sequence without the oldest token, and node 0 is the empty context. Every text
ends with an end token and is treated as if preceded by one; no context extends further back.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from searchlens.llm.batches import (
    Columns,
    extend_hash,
    lengths_to_offsets,
    find_run_starts,
)
from searchlens.llm.lookups import NOT_FOUND, HashIndex
from searchlens.llm.token_keys import compute_token_keys

ROOT = 0

CONTEXT_COUNTS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("depth", "context", "suffix", "count")]
)


class Tokens:
    """The lowercased words and end tokens of a batch of texts, as flat arrays.

    Attributes:
        hashes, tails, position: The two parts of each token's key, and its position in its text.
        lengths: The number of tokens in each text.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.hashes, self.tails, self.lengths = compute_token_keys(
            pc.ascii_lower(texts)
        )
        self.position = np.arange(len(self), dtype=np.int32)
        self.position -= np.repeat(
            lengths_to_offsets(self.lengths)[:-1].astype(np.int32), self.lengths
        )

    def __len__(self) -> int:
        return len(self.hashes)

    def shortest_contexts(self) -> np.ndarray:
        """Return the one-token context at every position."""
        # The last text's end token wraps around to precede the first text.
        return np.roll(self.hashes, 1)

    def deepen(
        self, positions: np.ndarray, suffixes: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, suffixes and hashes of candidate frequent contexts at ``depth``.

        ``positions`` lists every position with a frequent context one token shorter. A context is
        never more frequent than its prefix, so the previous position must also be in the list.
        """
        is_candidate = np.zeros(len(self) + 1, bool)
        is_candidate[1:][positions] = True
        is_candidate[lengths_to_offsets(self.lengths)] = False
        candidates = np.flatnonzero(is_candidate[positions])
        positions = positions.take(candidates)
        suffixes = suffixes.take(candidates)
        return (
            positions,
            suffixes,
            extend_hash(suffixes, self.hashes.take(positions - depth)),
        )

    def frequent_contexts(self, max_depth: int, min_support: float) -> Columns:
        """Return the empty context and all with a relative frequency of at least ``min_support``."""
        levels = [np.array([[0], [0], [0], [len(self)]])]
        contexts = self.shortest_contexts()
        positions = np.arange(len(self))
        suffixes = np.zeros(len(self), np.int64)
        for depth in range(1, max_depth + 1):
            sorted_contexts = np.sort(contexts)
            starts = find_run_starts(sorted_contexts)
            counts = np.diff(starts, append=len(contexts))
            frequent_runs = np.flatnonzero(counts >= min_support * len(self))
            frequent = sorted_contexts[starts[frequent_runs]]
            context_ids = HashIndex(frequent).find(contexts)
            matched = np.flatnonzero(context_ids != NOT_FOUND)
            unique_indices = np.empty_like(frequent_runs)
            unique_indices[context_ids.take(matched)] = matched
            depths = np.full(len(unique_indices), depth)
            levels.append(
                np.stack(
                    [depths, frequent, suffixes[unique_indices], counts[frequent_runs]]
                )
            )
            positions, suffixes, contexts = self.deepen(
                positions[matched], contexts[matched], depth + 1
            )
        return dict(zip(CONTEXT_COUNTS_SCHEMA.names, np.hstack(levels)))


@dataclass(frozen=True)
class ContextTree:
    """A tree stored as per-node arrays sorted by depth. Every context's suffix is also a node."""

    depth: np.ndarray
    context: np.ndarray
    parent: np.ndarray

    @classmethod
    def of(cls, contexts: pa.Table) -> ContextTree:
        """Build a tree from the ``depth``, ``context`` and ``suffix`` of every non-root node."""
        contexts = contexts.sort_by([("depth", "ascending"), ("context", "ascending")])
        depth, context, suffix = (
            np.append(0, contexts[name].to_numpy())
            for name in ("depth", "context", "suffix")
        )
        return cls(depth, context, pc.index_in(suffix, pa.array(context)).to_numpy())

    def __len__(self) -> int:
        return len(self.depth)

    @property
    def depths(self) -> range:
        """The depths below the root."""
        return range(1, self.depth[-1] + 1)

    def nodes_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return the node of each context, or a negative number if it is not in the tree."""
        return self._lookup.find(contexts)

    def states(self, tokens: Tokens) -> np.ndarray:
        """Return the node of each token's longest match in this tree of frequent contexts."""
        contexts = tokens.shortest_contexts()
        state = np.maximum(self.nodes_of(contexts), ROOT)
        positions = np.flatnonzero(state > ROOT)
        contexts = contexts.take(positions)
        for depth in self.depths[1:]:
            positions, _, contexts = tokens.deepen(positions, contexts, depth)
            node = self.nodes_of(contexts)
            matched = np.flatnonzero(node > ROOT)
            positions = positions[matched]
            contexts = contexts[matched]
            state[positions] = node[matched]
        return state

    def with_suffixes(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask of the root, the selected nodes and all their ancestors."""
        marked = selected | (self.depth == 0)
        for depth in reversed(self.depths):
            marked[self.parent[marked & (self.depth == depth)]] = True
        return marked

    def longest_marked(self, marked: np.ndarray) -> np.ndarray:
        """Map each node to itself if it is marked, otherwise to its longest marked suffix."""
        nearest = np.arange(len(self), dtype=np.int32)
        for depth in self.depths:
            unmarked = ~marked & (self.depth == depth)
            nearest[unmarked] = nearest[self.parent[unmarked]]
        return nearest

    @cached_property
    def _lookup(self) -> HashIndex:
        return HashIndex(self.context)
