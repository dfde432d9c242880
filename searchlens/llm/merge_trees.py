"""Byte-pair encoding (BPE) merges using segment trees over the ranks of adjacent pairs.

Each leaf stores ``rank * width + position`` for the pair starting at that position, and each
internal node stores the minimum of its children, so the root identifies the leftmost pair with the
lowest rank. A merge updates three leaves and propagates each update to the root. This repeats
until no mergeable pair remains.

The symbols of a piece form a circular linked list padded with at least one ``GAP`` sentinel, which
never merges, so neither end needs special handling.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from searchlens.llm.batches import lengths_to_offsets, concat_ranges

GAP = -1

_LOCKSTEP_WIDTH = 512
_LOCKSTEP_CELLS = 1 << 16


class MergeTable:
    """BPE merge rules in rank order, each a tuple of (left, right, result) symbol ids."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        self._no_rank = len(merges)
        self._result = np.array([result for _, _, result in merges], np.int64)
        self._rank_of = {
            (left << 32) | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pair_ranks = sorted(
            [*self._rank_of.items(), (np.iinfo(np.int64).max, self._no_rank)]
        )
        self._pairs, self._ranks = np.array(pair_ranks, np.int64).T.copy()

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each of the concatenated pieces and return token ids and offsets."""
        merged = symbols.astype(np.int64)
        offsets = lengths_to_offsets(lengths)
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths).tolist():
            pieces = np.flatnonzero(widths == width)
            batch_size = 1 if width > _LOCKSTEP_WIDTH else _LOCKSTEP_CELLS // width
            for batch in np.split(pieces, range(batch_size, len(pieces), batch_size)):
                positions = concat_ranges(offsets[batch], lengths[batch])
                padded_positions = concat_ranges(
                    np.arange(len(batch)) * width, lengths[batch]
                )
                padded = np.full(len(batch) * width, GAP)
                padded[padded_positions] = merged[positions]
                result = (
                    self._merge_many(padded, width)
                    if len(batch) > 1
                    else self._merge_one(padded)
                )
                merged[positions] = result[padded_positions]
        is_token = merged != GAP
        return merged[is_token].astype(np.int32), lengths_to_offsets(is_token)[offsets]

    def _merge_one(self, padded: np.ndarray) -> np.ndarray:
        """Apply merges to a single padded piece of any length."""
        symbols, width = padded.tolist(), len(padded)
        next_pos = [*range(1, width), 0]
        prev_pos = [width - 1, *range(width - 1)]

        def encode_leaf(pos: int) -> int:
            pair = (symbols[pos] << 32) | symbols[next_pos[pos]]
            return self._rank_of.get(pair, self._no_rank) * width + pos

        tree = [0] * width + [encode_leaf(pos) for pos in range(width)]
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < self._no_rank * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._result[rank]), GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            for pos in (prev_pos[left], left, right):
                node = width + pos
                tree[node] = encode_leaf(pos)
                while node := node >> 1:
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array(symbols)

    def _merge_many(self, symbols: np.ndarray, width: int) -> np.ndarray:
        """Merge a batch of short pieces, with one merge per unfinished piece per vectorized step.

        The segment trees are stored together, one array per level; the last array holds the roots.
        """
        size = len(symbols)
        position_grid = np.arange(size).reshape(-1, width)
        next_pos = np.roll(position_grid, -1, 1).ravel()
        prev_pos = np.roll(position_grid, 1, 1).ravel()

        def encode_leaves(positions: np.ndarray) -> np.ndarray:
            pairs = (symbols[positions] << 32) | symbols[next_pos[positions]]
            indices = np.searchsorted(self._pairs, pairs)
            ranks = np.where(
                self._pairs[indices] == pairs, self._ranks[indices], self._no_rank
            )
            return ranks * size + positions

        levels = [encode_leaves(position_grid.ravel())]
        while len(levels[-1]) > len(position_grid):
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        roots = levels[-1]
        while len(mergeable := roots[roots < self._no_rank * size]):
            rank, left = np.divmod(mergeable, size)
            right = next_pos[left]
            symbols[left], symbols[right] = self._result[rank], GAP
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[right]] = left
            nodes = np.concatenate([prev_pos[left], left, right])
            levels[0][nodes] = encode_leaves(nodes)
            for child_level, parent_level in zip(levels, levels[1:]):
                child_min = np.minimum(child_level[nodes], child_level[nodes ^ 1])
                nodes >>= 1
                parent_level[nodes] = child_min
        return symbols
