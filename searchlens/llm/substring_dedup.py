"""Cross-document substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash among its n-grams of ``minimiser_words`` words, so equal
windows have equal minimisers. Consecutive windows with the same minimiser form a super-k-mer, which
is shuffled to that minimiser's bucket as one packed string. Each bucket's windows are then sorted
by their words to find duplicates.

Two optimisations limit shuffle size and skew. Minimisers are counted first, and a super-k-mer whose
minimiser occurs only once is not shuffled. Buckets larger than ``bucket_size`` are split by
salting: duplicates found within a sub-bucket are final, and the remaining windows are compared
across sub-buckets by SHA-256 digest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, collect_set, pmod, struct, when, xxhash64

from searchlens.llm.batches import (
    Columns,
    WordBatch,
    extend_hash,
    hash_words,
    map_batches,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from searchlens.llm.frames import materialize, select_texts

_SORT_BATCH_ROWS = 4096

# Document ids are not necessarily unique, so per-text aggregations group by both columns.
_DOC_KEY = ["doc_id", "text_hash"]
_DOC_KEY_FIELDS = [(name, pa.int64()) for name in _DOC_KEY]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_OCCURRENCE_SCHEMA = pa.schema([*_DOC_KEY_FIELDS, ("minimiser", pa.int64())])
_SUPER_KMER_SCHEMA = pa.schema(
    [
        *_DOC_KEY_FIELDS,
        _SPAN_FIELDS[0],
        ("minimiser", pa.int64()),
        ("parts", pa.int64()),
        ("packed", pa.string()),
    ]
)
_MATCH_SCHEMA = pa.schema([*_DOC_KEY_FIELDS, *_SPAN_FIELDS, ("digest", pa.binary())])
_RESULT_SCHEMA = pa.schema(
    [
        *_DOC_KEY_FIELDS,
        ("n_words", pa.int64()),
        ("n_removed", pa.int64()),
        ("removed_spans", pa.list_(pa.struct(_SPAN_FIELDS))),
        ("kept_text", pa.string()),
    ]
)


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window_words: int = 50,
    minimiser_words: int = 16,
    bucket_size: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every word inside a window that also occurs in a document with a smaller id.

    Windows are matched against the original input, before any removal. ``minimiser_words`` and
    ``bucket_size`` affect only partitioning, not the result.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_removed``,
    ``removed_spans`` (zero-based word positions, end exclusive) and ``kept_text`` (the remaining
    words, joined by single spaces). Null texts are treated as empty, and texts shorter than a
    window keep all their words. Repeats within a text, or across rows with the same id, are not
    removed. Rows with a null id are excluded from matching and keep all their words. Empty input
    gives empty output. Texts are never truncated, and other columns are ignored regardless of
    their names.
    """
    if not 1 <= minimiser_words <= window_words:
        raise ValueError("minimiser_words must lie between 1 and window_words")
    processor = _WindowProcessor(window_words, minimiser_words)
    texts = select_texts(docs, id_col, text_col)

    occurrences = materialize(
        map_texts(texts.dropna(subset="doc_id"), processor.mention, _OCCURRENCE_SCHEMA)
    )
    texts_with_minimisers = _join_to_texts(
        texts, _find_shared_minimisers(occurrences, bucket_size)
    )
    buckets = (
        map_texts(texts_with_minimisers, processor.pack, _SUPER_KMER_SCHEMA)
        .withColumn("part", pmod(xxhash64(*_DOC_KEY, "start"), col("parts")))
        .repartition("minimiser", "part")
        .sortWithinPartitions("minimiser", "part")
    )
    matches = map_batches(
        buckets,
        lambda batches: map(processor.judge, _rebatch_by_bucket(batches)),
        _MATCH_SCHEMA,
    )
    return map_texts(
        _join_to_texts(texts, _find_duplicate_spans(matches)),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _join_to_texts(texts: DataFrame, text_aggregates: DataFrame) -> DataFrame:
    """Left-join aggregates to texts. Both calls have the same left side, so its shuffle is reused."""
    return texts.join(text_aggregates.hint("shuffle_hash"), _DOC_KEY, "left")


def _find_shared_minimisers(occurrences: DataFrame, bucket_size: int) -> DataFrame:
    """Collect each text's minimisers that repeat in the corpus, with their sub-bucket counts."""
    shared_minimisers = (
        occurrences.groupBy("minimiser")
        .count()
        .where(col("count") > 1)
        .select("minimiser", ceil(col("count") / bucket_size).alias("parts"))
    )
    # Materialize first: AQE cannot split a skewed key in a join directly on top of an aggregation.
    return (
        occurrences.join(
            materialize(shared_minimisers).hint("shuffle_hash"), "minimiser"
        )
        .groupBy(*_DOC_KEY)
        .agg(collect_set(struct("minimiser", "parts")).alias("shared"))
    )


def _find_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Collect each text's duplicate spans, found within a bucket or by digest across sub-buckets."""
    is_confirmed = col("digest").isNull()
    digest_window = Window.partitionBy(
        "digest", when(is_confirmed, xxhash64(*_DOC_KEY))
    )
    return (
        matches.withColumn("earliest", F.min("doc_id").over(digest_window))
        .where(is_confirmed | (col("doc_id") > col("earliest")))
        .groupBy(*_DOC_KEY)
        .agg(collect_set(struct("start", "end")).alias("lost"))
    )


class _SuperKmers(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    minimiser: np.ndarray


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side batch operations for a given window length and minimiser length."""

    length: int
    minimiser_length: int

    def mention(self, batch: pa.RecordBatch) -> Columns:
        super_kmers = self._super_kmers(WordBatch.of(batch["text"]))
        return {name: batch[name].take(super_kmers.row) for name in _DOC_KEY} | {
            "minimiser": super_kmers.minimiser
        }

    def pack(self, batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(batch["shared"].is_valid())
        words = WordBatch.of(batch["text"])
        shared_minimisers = batch["shared"].flatten()
        super_kmers = self._super_kmers(words)
        bucket_idx = pc.index_in(
            super_kmers.minimiser, shared_minimisers.field("minimiser")
        )
        is_shared = bucket_idx.is_valid().to_numpy(zero_copy_only=False)
        row, start, n_windows, minimiser = (values[is_shared] for values in super_kmers)
        return {
            "doc_id": batch["doc_id"].take(row),
            "text_hash": batch["text_hash"].take(row),
            "start": start,
            "minimiser": minimiser,
            "parts": shared_minimisers.field("parts").take(bucket_idx.drop_null()),
            "packed": _extract_passages(
                words, words.offsets[row] + start, n_windows + self.length - 1
            ),
        }

    def judge(self, batch: pa.RecordBatch) -> Columns:
        """Return duplicate spans, plus the unresolved windows of split buckets with their digests."""
        words = WordBatch.of(batch["packed"])
        row, positions = self._places(words)
        doc_id = batch["doc_id"].to_numpy()[row]
        rank = self._sorted_ranks(words, positions)
        min_doc_id = np.full(len(rank) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, rank, doc_id)
        is_duplicate = doc_id > min_doc_id[rank]

        duplicates = np.flatnonzero(is_duplicate)
        run_starts = find_run_starts(
            row[duplicates], duplicates - np.arange(len(duplicates))
        )
        unresolved = np.flatnonzero(
            ~is_duplicate & (batch["parts"].to_numpy()[row] > 1)
        )
        passages = _extract_passages(
            words, positions[unresolved], np.full(len(unresolved), self.length)
        )
        digests = [
            sha256(passage.encode()).digest() for passage in passages.to_pylist()
        ]

        first_idx = np.concatenate([duplicates[run_starts], unresolved])
        n_windows = np.concatenate(
            [np.diff(run_starts, append=len(duplicates)), np.ones_like(unresolved)]
        )
        start = (batch["start"].to_numpy() - words.offsets[:-1])[
            row[first_idx]
        ] + positions[first_idx]
        return {
            "doc_id": doc_id[first_idx],
            "text_hash": batch["text_hash"].take(row[first_idx]),
            "start": start,
            "end": start + n_windows + self.length - 1,
            "digest": [None] * len(run_starts) + digests,
        }

    def _places(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's row index and start position in the flattened word array."""
        counts = np.maximum(words.counts - self.length + 1, 0)
        return np.repeat(np.arange(len(counts)), counts), concat_ranges(
            words.offsets[:-1], counts
        )

    def _super_kmers(self, words: WordBatch) -> _SuperKmers:
        row, positions = self._places(words)
        minimiser = self._minimisers(words)[positions] if len(positions) else positions
        run_starts = find_run_starts(row, minimiser)
        # Only periodic text keeps the same minimiser for longer than a window. Split such runs so
        # that no packed string is longer than two windows.
        run_offsets = concat_ranges(0, np.diff(run_starts, append=len(positions)))
        first_idx = np.flatnonzero(run_offsets % self.length == 0)
        start = positions[first_idx] - words.offsets[row[first_idx]]
        return _SuperKmers(
            row[first_idx],
            start,
            np.diff(first_idx, append=len(positions)),
            minimiser[first_idx],
        )

    def _minimisers(self, words: WordBatch) -> np.ndarray:
        encoded = words.flat.dictionary_encode()
        word_hashes = hash_words(encoded.dictionary)[encoded.indices.to_numpy()]
        ngram_hashes = _rolling_reduce(word_hashes, self.minimiser_length, extend_hash)
        return _rolling_reduce(
            ngram_hashes, self.length - self.minimiser_length + 1, np.minimum
        )

    def _sorted_ranks(self, words: WordBatch, positions: np.ndarray) -> np.ndarray:
        """Dense-rank windows by their words, so ranks are equal exactly when the windows are."""
        codes = words.flat.dictionary_encode().indices.to_numpy()
        window_codes = sliding_window_view(codes, self.length)[positions]
        window_type = pa.binary(codes.itemsize * self.length)
        windows = pa.Array.from_buffers(
            window_type, len(positions), [None, pa.py_buffer(window_codes)]
        )
        return pc.rank(windows, tiebreaker="dense").to_numpy().astype(np.int64)


def _rolling_reduce(
    values: np.ndarray, length: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``length`` values by doubling. Combined ranges may overlap."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _extract_passages(
    words: WordBatch, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return WordBatch(
        words.flat.take(concat_ranges(starts, lengths)), lengths_to_offsets(lengths)
    ).joined()


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows to about ``_SORT_BATCH_ROWS`` each. Only split buckets may span batches."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        is_split = pending["parts"].to_numpy() > 1
        bounds = np.union1d(
            find_run_starts(pending["minimiser"].to_numpy()), np.flatnonzero(is_split)
        )
        bounds = bounds[find_run_starts(bounds // _SORT_BATCH_ROWS)]
        for start, length in zip(bounds, np.diff(bounds)):
            yield pending.slice(start, length)
        pending = pending.slice(bounds[-1])
    if pending is not None:
        yield pending


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = WordBatch.of(batch["text"])
    spans = batch["lost"].flatten()
    row = pc.list_parent_indices(batch["lost"]).to_numpy()
    coverage_deltas = np.zeros(len(words.flat) + 1, np.int64)
    for endpoint, delta in (("start", 1), ("end", -1)):
        np.add.at(
            coverage_deltas,
            words.offsets[row] + spans.field(endpoint).to_numpy(),
            delta,
        )
    is_removed = np.cumsum(coverage_deltas[:-1]) > 0
    retained_words = words.where(~is_removed)
    return {
        "doc_id": batch["doc_id"],
        "text_hash": batch["text_hash"],
        "n_words": words.counts,
        "n_removed": words.counts - retained_words.counts,
        "removed_spans": _positions_to_spans(np.flatnonzero(is_removed), words.offsets),
        "kept_text": retained_words.joined(),
    }


def _positions_to_spans(positions: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Merge consecutive word positions into a list of spans for each text."""
    row = np.searchsorted(offsets, positions, side="right") - 1
    run_starts = find_run_starts(row, positions - np.arange(len(positions)))
    start = positions[run_starts] - offsets[row[run_starts]]
    bounds = [
        start.astype(np.int32),
        (start + np.diff(run_starts, append=len(positions))).astype(np.int32),
    ]
    spans = pa.StructArray.from_arrays(bounds, names=["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row[run_starts], np.arange(len(offsets))), spans
    )
