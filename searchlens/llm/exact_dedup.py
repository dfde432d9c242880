"""Exact deduplication using a hash-bucketed index with one cuckoo filter per bucket.

A document's content is its text with all whitespace removed. The digest, a 64-bit hash of the
content, determines the bucket and is the key inserted into the filter. A filter miss guarantees
that the content is new. A hit may be a false positive or a hash collision, so it is verified
against the content stored in the bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    length,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from searchlens.llm.batches import (
    Columns,
    Record,
    records_to_columns,
    map_groups,
    map_texts,
)
from searchlens.llm.cuckoo import CuckooFilter
from searchlens.llm.frames import (
    join_salted,
    materialize,
    materialize_with_row_ids,
    select_texts,
)
from searchlens.llm.text import WHITESPACE_PATTERN

BUCKET_BYTES = 4 << 20
MIN_BUCKETS = 1024

_ENTRY_OVERHEAD_BYTES = 600
_HITS_PER_BATCH = 10_000

_ENTRIES = pa.schema(
    [
        ("digest", pa.int64()),
        ("text", pa.string()),
        ("text_sha256", pa.string()),
        ("keep_id", pa.int64()),
        ("keep_hash", pa.int64()),
        ("keep_chars", pa.int64()),
        ("group_size", pa.int64()),
    ]
)
_FILTERS = pa.schema([("bucket", pa.int64()), ("filter", pa.binary())])
_BUCKETS = pa.unify_schemas([_FILTERS, _ENTRIES])
_HITS = pa.schema([("digest", pa.int64())])

_BucketFn = Callable[[int, CuckooFilter, Iterator[Record]], Iterator[Columns]]


def find_exact_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group texts that are identical ignoring whitespace, and select one survivor per group.

    The survivor is the row with the most code points, with ties broken by smallest id (nulls last).
    Returns one row per input row: ``doc_id``, ``text_hash``, ``keep_id``, ``group_size``, ``kept``
    and the content's ``text_sha256``. Null, empty and whitespace-only texts form one group.
    Identical rows each count toward the group size, and exactly one row per group is kept. Empty
    input returns no rows. Texts are never truncated, and other columns are ignored regardless of
    their names.
    """
    rows = _normalize_contents(docs, id_col, text_col)
    keys = rows.select(
        "doc_id", "text_hash", "text_sha256", octet_length("text").alias("bytes")
    )
    keys = materialize_with_row_ids(keys)
    n_bytes = keys.agg(F.sum(col("bytes") + _ENTRY_OVERHEAD_BYTES)).first()[0] or 0
    entries = _entries(
        _build_buckets(rows, MIN_BUCKETS + n_bytes // BUCKET_BYTES, with_text=False)
    )

    # The index identifies survivors by id and text. If rows share both, keep the lowest row id.
    first_rows = keys.groupBy(struct("doc_id", "text_hash", "text_sha256").alias("key"))
    first_rows = first_rows.agg(F.min("row").alias("keep_row"))
    is_survivor = expr(
        "struct(keep_id AS doc_id, keep_hash AS text_hash, text_sha256) = key"
    )
    groups = entries.join(first_rows, is_survivor).select(
        "text_sha256", "keep_id", "keep_row", "group_size"
    )
    return (
        join_salted(keys, groups, "text_sha256", "row")
        .withColumn("kept", col("row") == col("keep_row"))
        .select("doc_id", "text_hash", "keep_id", "group_size", "kept", "text_sha256")
    )


@dataclass(frozen=True)
class ContentIndex:
    """Immutable index of the current contents of a corpus. Each update returns a new index.

    Input documents need ``doc_id`` and ``text`` columns and are handled as in
    ``find_exact_duplicates``. Choose ``buckets`` so that a single insert adds a few megabytes to
    each bucket.
    """

    buckets: int
    entries: DataFrame
    filters: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, buckets: int = MIN_BUCKETS) -> ContentIndex:
        bucket_rows = materialize(
            _build_buckets(_normalize_contents(docs), buckets, with_text=True)
        )
        return cls(
            buckets, _entries(bucket_rows), bucket_rows.select(*_FILTERS.names).dropna()
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ContentIndex:
        layout, entries, filters = (
            spark.read.parquet(f"{folder}/{subdir}")
            for subdir in ("layout", "entries", "filters")
        )
        return cls(layout.first()["buckets"], entries, filters)

    def save(self, folder: str) -> None:
        """Save to a new folder. The layout is written last so a partial index cannot be loaded."""
        self.entries.write.parquet(f"{folder}/entries")
        self.filters.write.parquet(f"{folder}/filters")
        layout = self.entries.sparkSession.range(1).select(
            lit(self.buckets).alias("buckets")
        )
        layout.write.parquet(f"{folder}/layout")

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and the indexed ``keep_id`` for each matching row."""
        return self._verified(_normalize_contents(docs)).select(
            "doc_id", "text_hash", "keep_id"
        )

    def insert(self, docs: DataFrame) -> ContentIndex:
        """Add new contents to the index. Existing entries keep their current survivor."""
        incoming = self.build(docs, self.buckets).entries
        existing = self._verified(
            incoming.withColumnRenamed("keep_id", "doc_id")
        ).select("text_sha256")
        new_entries = materialize(incoming.join(existing, "text_sha256", "left_anti"))
        return self._holding(self.entries.unionByName(new_entries))

    def delete(self, docs: DataFrame) -> ContentIndex:
        """Remove the documents' contents from the index, ignoring any that are not indexed."""
        to_delete = materialize(
            self._verified(_normalize_contents(docs)).select("text_sha256").distinct()
        )
        return self._holding(self.entries.join(to_delete, "text_sha256", "left_anti"))

    def _verified(self, rows: DataFrame) -> DataFrame:
        hits = self._through_filters(
            rows.select("digest").distinct(), _probe_bucket, _HITS
        )
        candidates = self.entries.join(hits, "digest", "left_semi")
        candidates = candidates.select(
            "digest", "keep_id", col("text").alias("stored_text")
        )
        return join_salted(rows, candidates, "digest", "doc_id").where(
            "text = stored_text"
        )

    def _holding(self, entries: DataFrame) -> ContentIndex:
        """Return a new index with ``entries``. Updating the filters shuffles only the digests."""
        old_digests = self.entries.select("digest", lit(False).alias("now"))
        digests = (
            old_digests.unionByName(entries.select("digest", lit(True).alias("now")))
            .groupBy("digest")
            .agg(
                bool_or(~col("now")).alias("was_live"), bool_or("now").alias("is_live")
            )
        )
        filters = materialize(self._through_filters(digests, _update_bucket, _FILTERS))
        return replace(self, entries=entries, filters=filters)

    def _through_filters(
        self, digests: DataFrame, func: _BucketFn, schema: pa.Schema
    ) -> DataFrame:
        """Call ``func`` with each bucket's id, cuckoo filter and digests."""

        def process_bucket(bucket: int, records: Iterator[Record]) -> Iterator[Columns]:
            first = next(records)
            digest_records = records if first["filter"] else chain([first], records)
            return func(bucket, CuckooFilter(first["filter"]), digest_records)

        rows = digests.withColumn("bucket", _bucket_id(self.buckets))
        rows = rows.unionByName(self.filters, allowMissingColumns=True)
        return map_groups(
            rows, "bucket", process_bucket, schema, col("filter").isNull()
        )


class _Bucket:
    """In-memory entries with a cuckoo filter. Entries with the same content are merged."""

    def __init__(self, entries: Iterable[Record]) -> None:
        self.filter = CuckooFilter()
        self._stored: dict[int, list[Record]] = {}
        for entry in entries:
            self._add(entry)

    def __iter__(self) -> Iterator[Record]:
        return chain.from_iterable(self._stored.values())

    def _add(self, entry: Record) -> None:
        digest = entry["digest"]
        candidates = self._stored.get(digest, []) if digest in self.filter else []
        for existing in candidates:
            if existing["text"] == entry["text"]:
                group_size = existing["group_size"] + entry["group_size"]
                existing.update(
                    min(existing, entry, key=_survivor_sort_key), group_size=group_size
                )
                return
        self._stored[digest] = [*candidates, entry]
        if not candidates:
            self.filter.insert(digest, self._stored)


def _survivor_sort_key(entry: Record) -> tuple:
    return (
        -entry["keep_chars"],
        entry["keep_id"] is None,
        entry["keep_id"],
        entry["keep_hash"],
    )


def _normalize_contents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    return (
        select_texts(docs, id_col, text_col)
        .withColumn("n_chars", length("text").cast("long"))
        .withColumn("text", regexp_replace("text", f"{WHITESPACE_PATTERN}+", ""))
        .withColumns({"digest": _digest(col("text")), "text_sha256": sha2("text", 256)})
    )


def _digest(content: Column) -> Column:
    return xxhash64(content)


def _bucket_id(buckets: int) -> Column:
    return pmod(col("digest"), lit(buckets))


def _build_buckets(rows: DataFrame, buckets: int, *, with_text: bool) -> DataFrame:
    """Build the entries and cuckoo filter for each bucket.

    Each input batch is deduplicated map-side, so a heavily duplicated text is shuffled only once
    per batch.
    """

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        return records_to_columns(_Bucket(batch.to_pylist()), _ENTRIES)

    def build_bucket(bucket_id: int, entries: Iterator[Record]) -> Iterator[Columns]:
        bucket = _Bucket(entries)
        output_entries = (
            bucket if with_text else (entry | {"text": None} for entry in bucket)
        )
        yield records_to_columns(
            [{"bucket": bucket_id, "filter": bytes(bucket.filter)}, *output_entries],
            _BUCKETS,
        )

    renames = {"doc_id": "keep_id", "text_hash": "keep_hash", "n_chars": "keep_chars"}
    row_entries = rows.withColumnsRenamed(renames).withColumn("group_size", lit(1))
    merged = map_texts(row_entries, deduplicate_batch, _ENTRIES)
    return map_groups(
        merged.withColumn("bucket", _bucket_id(buckets)),
        "bucket",
        build_bucket,
        _BUCKETS,
    )


def _entries(buckets: DataFrame) -> DataFrame:
    return buckets.where(col("digest").isNotNull()).select(*_ENTRIES.names)


def _probe_bucket(
    _: int, live: CuckooFilter, records: Iterator[Record]
) -> Iterator[Columns]:
    hits = (record["digest"] for record in records if record["digest"] in live)
    return ({"digest": digests} for digests in batched(hits, _HITS_PER_BATCH))


def _update_bucket(
    bucket: int, live: CuckooFilter, records: Iterator[Record]
) -> Iterator[Columns]:
    records = list(records)
    current_digests = {record["digest"] for record in records if record["was_live"]}
    target_digests = {record["digest"] for record in records if record["is_live"]}
    for digest in sorted(current_digests - target_digests):
        current_digests.remove(digest)
        live.delete(digest)
    for digest in sorted(target_digests - current_digests):
        current_digests.add(digest)
        live.insert(digest, current_digests)
    yield {"bucket": [bucket], "filter": [bytes(live)]}
