"""Helpers for running vectorized code on bounded batches of a partition, plus array utilities."""

from __future__ import annotations

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

SLICE_BYTES = 8 << 20

Columns = dict[str, Any]
Record = dict[str, Any]


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object from this package, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: pa.Schema,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields dicts of columns keyed by name."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers run GC after each task, and rescanning the loaded libraries costs as much as a
        # short task. Freeze the objects that exist before the first task so that GC skips them.
        if not gc.get_freeze_count():
            gc.freeze()
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)
        # The worker is reused across tasks and shares a memory limit with its JVM.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_partition, from_arrow_schema(schema))


def map_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to slices of whole rows, each with about ``SLICE_BYTES`` of ``text``."""
    return map_batches(
        rows, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[Any, Iterator[Record]], Iterable[Columns]],
    schema: pa.Schema,
    *order: Column,
    task: Column | None = None,
) -> DataFrame:
    """Stream each key's records through ``func`` in the given order, without buffering the group.

    Hash partitioning is skewed when there are only a few large groups. If ``task`` numbers the
    groups, they are assigned to partitions round-robin instead.
    """

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key_value, group in groupby(iter_records(batches), itemgetter(key)):
            yield from func(key_value, group)

    if task is None:
        rows = rows.repartition(key)
    else:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        rows = rows.repartitionById(num_partitions, (task % num_partitions).cast("int"))
    return map_batches(
        rows.sortWithinPartitions(key, *order), process_partition, schema
    )


def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield each row as a dict. Lists of int32 can be long, so they are kept as NumPy arrays."""

    def convert_column(column: pa.Array) -> Iterable:
        if column.type == pa.list_(pa.int32()):
            return column.to_numpy(zero_copy_only=False)
        return column.to_pylist()

    for batch in batches:
        names = batch.column_names
        yield from (
            dict(zip(names, row)) for row in zip(*map(convert_column, batch.columns))
        )


def records_to_columns(records: Iterable[Record], schema: pa.Schema) -> Columns:
    """Convert records to columns, filling missing fields with null."""
    records = list(records)
    return {name: [record.get(name) for record in records] for name in schema.names}


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        total_bytes = offsets[-1] + 1
        slice_ids = offsets[:-1] * (total_bytes // SLICE_BYTES + 1) // total_bytes
        for start, end in pairwise([*find_run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, end - start)


class WordBatch(NamedTuple):
    """The flattened words of several texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    flat: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Split texts on ASCII whitespace."""
        parts = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
        return cls(parts.flatten(), parts.offsets.to_numpy()).where(is_word)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> WordBatch:
        return WordBatch(self.flat.filter(mask), lengths_to_offsets(mask)[self.offsets])

    def joined(self, separator: str = " ") -> pa.Array:
        lists = pa.LargeListArray.from_arrays(self.offsets, self.flat)
        return pc.binary_join(lists, pa.scalar(separator, self.flat.type))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across machines."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words)
    ).view(np.int64)


def extend_hash(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one word. The arithmetic wraps on overflow."""
    return (hashes ^ (hashes >> 29)) * np.int64(0x2545F4914F6CDD1D) + word_hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any column changes value, including the first index."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_start)
