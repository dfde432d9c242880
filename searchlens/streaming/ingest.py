"""Ingest all requests into a typed table so that reports and streams can skip JSON parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.functions.times import utc_date
from searchlens.operators.requests import parse_requests
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import EVENT_DATE, EVENT_LOG, REQUESTS, Feeds
from searchlens.sources.schemas import REQUEST_SCHEMA
from searchlens.sources.tables import Store
from searchlens.streaming.batches import AppendOnlyTable

__all__ = ["stream_request_ingest"]

REQUEST_TABLE = AppendOnlyTable(
    REQUESTS, f"{REQUEST_SCHEMA}, arrived_at timestamp", EVENT_DATE
)


def stream_request_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new requests from the event log to the request table and return its main columns."""
    requests = _ingest_new_requests(
        Feeds(spark, data_dir, settings), Store.of(spark, settings)
    )
    return requests.drop("request_id", "session_id", "arrived_at", EVENT_DATE)


def with_request_table(
    spark: SparkSession, data_dir: str, settings: Settings
) -> Settings:
    """Update the request table and return settings that make reports read from it."""
    if {REQUESTS, EVENT_LOG} & settings.overrides.keys():
        return settings
    requests = _ingest_new_requests(
        Feeds(spark, data_dir, settings), Store.of(spark, settings)
    )
    return settings.using(requests=requests)


def get_request_stream(
    stream_name: str, feeds: Feeds, store: Store, *fields: str
) -> DataFrame:
    """Stream requests from the request table if it exists, otherwise from the parsed event log.

    A checkpoint is only valid for one source, so each stream is pinned to its initial source. In
    ``availableNow`` mode, the request table is updated first. A long-running stream requires
    ``stream_request_ingest`` to run concurrently.
    """
    source = store.note(f"{stream_name}.source") or (
        REQUESTS if store.has(REQUESTS) else EVENT_LOG
    )
    store.set_note(f"{stream_name}.source", source)
    if source == EVENT_LOG:
        return feeds.request_stream(*fields)
    if REQUESTS not in feeds.settings.overrides and not feeds.settings.stream_interval:
        _ingest_new_requests(feeds, store)
    return REQUEST_TABLE.follow(store, feeds.settings.max_files_per_batch)


def _ingest_new_requests(feeds: Feeds, store: Store) -> DataFrame:
    """Append new requests without a shuffle, so each task writes to only a few date partitions."""
    requests = parse_requests(feeds.read_stream(EVENT_LOG), feeds.settings.log_format)
    REQUEST_TABLE.fill(requests, utc_date(), store, feeds.settings)
    return REQUEST_TABLE.read(store)
