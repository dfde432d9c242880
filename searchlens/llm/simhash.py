"""SimHash near-duplicate detection, using a grid range join over segment popcounts.

Each fingerprint is split into segments whose popcounts form a point on an integer grid. Flipping a
bit moves the point by one step, so the Manhattan distance between two points is a lower bound on
the Hamming distance between their fingerprints. Any two points within the maximum distance have a
cell halfway between them. Each point is therefore replicated to all cells within half that
distance, and an equi-join on the cell yields candidate pairs, which are then compared exactly.

Fingerprints are deduplicated before the join, so exact duplicates collapse to a single point and
the number of edges per point is bounded: 2,080 for a distance of two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    call_function,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    lit,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from searchlens.llm.batches import Columns, map_batches
from searchlens.llm.components import find_component_roots
from searchlens.llm.frames import (
    join_salted,
    materialize,
    materialize_with_row_ids,
    select_texts,
)
from searchlens.llm.text import lower_ascii, evaluate_once, extract_words

BITS = 64

_VOTE_BATCH_SIZE = 1 << 15
_FINGERPRINTS = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "text_hash", "fingerprint")]
)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    segments: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster documents into connected components, linking those within ``max_distance`` bits.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``fingerprint`` (a signed long),
    ``component_id`` (the smallest id in the component) and ``kept`` (true for the row with that
    id). Null ids sort last, so ``component_id`` is null only if the component has no other id. At
    most one of a component's distinct texts with the same id is kept, while rows with the same id
    and text get the same result. Null, empty and blank texts have fingerprint zero and are matched
    like any other. Empty input gives empty output. A tied majority vote gives a 0 bit. Texts are
    never truncated, and other columns are ignored regardless of their names.
    """
    fingerprinted_docs = materialize_with_row_ids(
        compute_fingerprints(docs, shingle_words, id_col, text_col)
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprinted_docs.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(find_similar_pairs(nodes, max_distance, segments))
    nodes = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes = materialize(nodes.withColumn("root", coalesce("root", "fingerprint")))
    canonical_docs = nodes.groupBy("root").agg(F.min("first").alias("first"))
    components = join_salted(nodes.drop("first"), canonical_docs, "root", "fingerprint")
    return join_salted(fingerprinted_docs, components, "fingerprint", "row").select(
        *_FINGERPRINTS.names,
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("kept"),
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compute each row's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Shingles are lowercased and weighted by frequency. A text with fewer than ``shingle_words``
    words is treated as a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        shingle_hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", F.slice(words, start, shingle_words))
            ),
        )
        return when(size(words) > 0, shingle_hashes).otherwise(array())

    hashes = evaluate_once(
        extract_words(lower_ascii(col("text"))), hash_shingles
    ).alias("hashes")
    hashed_docs = select_texts(docs, id_col, text_col).select(
        "doc_id", "text_hash", hashes
    )
    return map_batches(hashed_docs, _fingerprint_batches, _FINGERPRINTS)


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, segments: int = 32
) -> DataFrame:
    """Return (``high``, ``low``) pairs of distinct fingerprints within ``max_distance`` bits.

    A pair appears once per shared cell. ``segments`` does not affect which pairs are found. More
    segments give sparser cells but a higher fan-out: about 49 cells per point for 32 segments and
    a distance of two bits. For larger distances, use 16 or 8.
    """
    if max_distance < 0 or segments not in (2, 4, 8, 16, 32):
        raise ValueError(
            "max_distance must not be negative, and segments must divide 64 evenly"
        )
    width = BITS // segments
    origin_cell = _compute_grid_cell(col("fingerprint"), width).alias("cell")
    grid = fingerprints.select("fingerprint", origin_cell, lit(0).alias("axis"))
    for _ in range(max_distance // 2):
        grid = _expand_to_neighbour_cells(grid, width)
    expanded_grid = (
        _expand_to_neighbour_cells(grid, width) if max_distance % 2 else grid
    )

    high = grid.select("cell", col("fingerprint").alias("high"))
    low = expanded_grid.select("cell", col("fingerprint").alias("low"))
    distance = bit_count(col("high").bitwiseXOR(col("low")))
    pairs = high.join(low.hint("merge"), "cell")
    return pairs.where((col("high") > col("low")) & (distance <= max_distance)).drop(
        "cell"
    )


def _compute_grid_cell(fingerprint: Column, width: int) -> Column:
    """Pack the grid coordinates into a long by replacing each segment with its popcount."""
    popcounts = (
        shiftleft(
            bit_count(_extract_segment(fingerprint, lit(shift), width)).cast("long"),
            shift,
        )
        for shift in range(0, BITS, width)
    )
    return reduce(lambda acc, popcount: acc.bitwiseOR(popcount), popcounts)


def _expand_to_neighbour_cells(grid: DataFrame, width: int) -> DataFrame:
    """Replicate each row to its own cell and to adjacent cells on its last-used or a later axis."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, BITS, width) for step in (-1, 1)),
    ]
    shifts, steps = (lit(list(values)) for values in zip(*moves))
    shift, step = col("shift"), col("step")
    popcount = _extract_segment(col("cell"), shift, width)
    xor_mask = call_function("shiftleft", popcount.bitwiseXOR(popcount + step), shift)
    return (
        grid.select("*", inline(arrays_zip(shifts.alias("shift"), steps.alias("step"))))
        .where(
            (step == 0) | ((shift >= col("axis")) & (popcount + step).between(0, width))
        )
        .select(
            "fingerprint",
            col("cell").bitwiseXOR(xor_mask).alias("cell"),
            when(step == 0, BITS).otherwise(shift).alias("axis"),
        )
    )


def _extract_segment(bits: Column, shift: Column, width: int) -> Column:
    return call_function("shiftrightunsigned", bits, shift).bitwiseAND((1 << width) - 1)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        hashes, offsets = (
            batch["hashes"].values.to_numpy(),
            batch["hashes"].offsets.to_numpy(),
        )
        simhashes = [
            _majority_vote_hash(hashes[start:end]) for start, end in pairwise(offsets)
        ]
        yield {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "fingerprint": simhashes,
        }


def _majority_vote_hash(hashes: np.ndarray) -> int:
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()
