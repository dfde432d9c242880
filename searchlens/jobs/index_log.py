"""Maintain the index snapshot log incrementally, so that no run has to scan the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from searchlens.functions.times import utc_date
from searchlens.operators.freshness import POLLED_AT, STATE
from searchlens.periods import Period, merge_periods, start_of_day
from searchlens.settings import Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import FEED_SCHEMAS
from searchlens.sources.tables import Store, TableSpec
from searchlens.streaming.batches import for_each_batch

_FEED = "freshness_log"

FRESHNESS_LOG = TableSpec(
    _FEED, FEED_SCHEMAS[_FEED], POLLED_AT, order=("service_name",)
)
CLOSING_SNAPSHOTS = TableSpec(
    "daily_closing_snapshots",
    f"service_name string, {POLLED_AT} timestamp, {STATE} string, target_lag string",
    time_column=POLLED_AT,
    unit="month",
)


def log_index_snapshots(spark: SparkSession, data_dir: str, settings: Settings) -> None:
    """Append snapshots from new feed files, deduplicating against only the affected days."""
    feeds = Feeds(spark, data_dir, settings)
    store = Store.of(spark, settings)
    log_table = store.table(FRESHNESS_LOG)
    closing_table = store.table(CLOSING_SNAPSHOTS)

    def process_batch(snapshots: DataFrame, _: int = 0) -> None:
        # Safe to collect: one row per calendar day.
        dates = snapshots.select(utc_date(POLLED_AT)).distinct().collect()
        if periods := merge_periods(Period.of_days(day, day) for (day,) in dates):
            log_table.insert_missing(snapshots.distinct(), snapshots.columns, *periods)
            grouped = log_table.read(*periods).groupBy(
                "service_name", utc_date(POLLED_AT)
            )
            latest = grouped.agg(
                F.max(struct(POLLED_AT, STATE, "target_lag")).alias("last")
            )
            closing_table.replace(latest.select("service_name", "last.*"), periods)

    if _FEED in settings.overrides:
        process_batch(feeds.read(_FEED))
    else:
        for_each_batch(feeds.read_stream(_FEED), _FEED, store, settings, process_batch)


def read_logged_snapshots(store: Store, period: Period) -> DataFrame:
    """Return the snapshots needed for an as-of lookup at any time in ``period``.

    The result includes each service's latest snapshot as of that time, regardless of its age.
    """
    day_start = start_of_day(period.first_day)
    closing_snapshots = store.table(CLOSING_SNAPSHOTS).read(Period(end=day_start))
    recent_snapshots = store.table(FRESHNESS_LOG).read(Period(day_start, period.end))
    return closing_snapshots.unionByName(
        recent_snapshots.select(*closing_snapshots.columns)
    )
