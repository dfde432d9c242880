"""Maintain the raw event log, partitioned by event date so that reports can prune partitions.

The log is written to ``raw_events.parquet`` in the store, and any job can use it as its event feed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searchlens.functions.times import utc_date
from searchlens.periods import DAY, EPOCH, MICROSECOND, Period, floor_timestamp
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.batch_tables import BatchSpec, BatchTable
from searchlens.sources.feeds import EVENT_DATE, EVENT_LOG, Feeds
from searchlens.sources.schemas import FEED_SCHEMAS
from searchlens.sources.tables import Store, with_shared_store

__all__ = ["maintain_event_log", "event_log_upkeep"]

RETENTION_DAYS = 90

STORED_LOG = BatchSpec(
    f"{EVENT_LOG}.parquet",
    f"{EVENT_DATE} date, {FEED_SCHEMAS[EVENT_LOG]}, loaded_at timestamp",
    time_column=EVENT_DATE,
    bulky=True,
)

_BEGUN = f"{EVENT_LOG}.begun"
_FINISHED = f"{EVENT_LOG}.finished"


def maintain_event_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: int = RETENTION_DAYS,
) -> DataFrame:
    """Append new events received by ``as_of``, drop expired date partitions, and return the log.

    All event types are stored unchanged, including duplicates. The input and any partitions without
    new or expired events are not modified. An interrupted run is completed before the next starts.
    """
    feeds = Feeds(spark, data_dir, settings)
    store = Store.of(spark, settings)
    if store.root == str(data_dir).rstrip("/"):
        raise ValueError("the stored log cannot be its own input")
    table = BatchTable(store, STORED_LOG)
    expired_period = Period(end=floor_timestamp(settings.as_of, DAY) - days * DAY)
    for run_time in (_read_stored_timestamp(store, _BEGUN), settings.as_of):
        watermark = _read_stored_timestamp(store, _FINISHED)
        if run_time and not (watermark and watermark >= run_time):
            store.set_note(_BEGUN, run_time.isoformat())
            period = Period.through(run_time)
            events = feeds.arrivals(
                replace(period, start=watermark + MICROSECOND) if watermark else period
            )
            events = events.withColumns(
                {EVENT_DATE: utc_date(), "loaded_at": lit(run_time)}
            )
            table.add(
                events.where(~expired_period.touches(EVENT_DATE)),
                (run_time - EPOCH) // MICROSECOND,
            )
            store.set_note(_FINISHED, run_time.isoformat())
    table.delete(expired_period)
    return table.read()


def event_log_upkeep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    days: int = RETENTION_DAYS,
    instants: Sequence[datetime] = (),
) -> DataFrame:
    """Simulate ``maintain_event_log`` at each of ``instants`` and return the resulting log.

    The defaults are one day before ``as_of``, ``as_of`` and the next January 1, which shows what
    would remain for a year-end audit. The runs use a new store, so the real log is not modified.
    """
    settings = with_shared_store(spark, replace(settings, store_dir=None))
    as_of = settings.as_of
    for run_time in instants or (as_of - DAY, as_of, datetime(as_of.year + 1, 1, 1)):
        events = maintain_event_log(
            spark, data_dir, replace(settings, as_of=run_time), days
        )
    return events


def _read_stored_timestamp(store: Store, name: str) -> datetime | None:
    return datetime.fromisoformat(text) if (text := store.note(name)) else None
