"""Exact hourly and daily metrics over the settled part of the lookback window.

Percentiles and distinct counts are not additive, so the stream retains the requests in the lookback
window. Each batch recomputes and writes only the (hour, caller) groups it affects, followed by the
corresponding daily summaries. When ``as_of`` advances, the groups at both boundaries of the
lookback window are recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from searchlens.functions.times import EVENT_TIME, utc_hour
from searchlens.operators.requests import CALLER, OUTCOME, QUERY, with_defaults
from searchlens.operators.rollups import (
    build_daily_service_summary,
    compute_hourly_metrics,
)
from searchlens.operators.skew import semi_join_null_safe
from searchlens.periods import DAY, Period, merge_periods
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.batch_tables import BATCH, BatchSpec, BatchTable
from searchlens.sources.feeds import Feeds
from searchlens.sources.tables import Store, TableSpec
from searchlens.streaming.batches import for_each_batch
from searchlens.streaming.ingest import get_request_stream

__all__ = ["stream_hourly_metrics", "stream_daily_service_summary"]

_HOURLY_KEYS = ("hour_bucket", *CALLER)


def _get_latest_metrics(entries: DataFrame) -> DataFrame:
    """Return the latest row per hour and caller, dropping tombstones (null ``request_count``)."""
    window_spec = Window.partitionBy(*_HOURLY_KEYS).orderBy(
        desc(BATCH), desc("request_count")
    )
    ranked = entries.withColumn("age", row_number().over(window_spec))
    return ranked.where("age = 1 AND request_count IS NOT NULL").drop("age")


LOOKBACK_REQUESTS = BatchSpec(
    "lookback_requests",
    """event_timestamp timestamp, service_name string, user_name string, role_name string,
    query_text string, response_time_ms bigint, status_code bigint""",
    time_column=EVENT_TIME,
)
HOURLY_METRICS = BatchSpec(
    "hourly_metrics",
    """hour_bucket timestamp, service_name string, user_name string, role_name string,
    request_count bigint, avg_latency_ms double, p50_ms double, p95_ms double, p99_ms double,
    max_latency_ms bigint, error_count bigint, error_rate_pct double, unique_queries bigint""",
    time_column="hour_bucket",
    order=("service_name",),
    merge=_get_latest_metrics,
)
DAILY_SERVICE_SUMMARY = TableSpec(
    "daily_service_summary",
    """day_bucket date, service_name string, daily_requests bigint, daily_active_users bigint,
    avg_latency_ms double, peak_p95_ms double, daily_errors bigint, daily_error_rate_pct double""",
    time_column="day_bucket",
    unit="month",
    order=("service_name",),
)


def stream_hourly_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return exact percentiles and distinct query counts per hour, service, user and role."""
    return _MetricsPipeline(Feeds(spark, data_dir, settings)).catch_up().hourly.read()


def stream_daily_service_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily metrics per service, rolled up from the same stream's hourly table."""
    return _MetricsPipeline(Feeds(spark, data_dir, settings)).catch_up().daily.read()


class _MetricsPipeline:
    """Incrementally maintains the lookback request, hourly metrics and daily summary tables."""

    def __init__(self, feeds: Feeds) -> None:
        self.feeds = feeds
        self.settings = feeds.settings
        self.store = Store.of(feeds.spark, feeds.settings)
        self.requests = BatchTable(self.store, LOOKBACK_REQUESTS)
        self.hourly = BatchTable(self.store, HOURLY_METRICS)
        self.daily = self.store.table(DAILY_SERVICE_SUMMARY)

    def catch_up(self) -> _MetricsPipeline:
        self._move_lookback()
        # Also retain requests after the settled period; they are needed once it advances.
        retention_filter = Period(start=self.settings.settled.start).contains(
            EVENT_TIME
        )
        fields = (*CALLER, QUERY, *OUTCOME)
        requests = get_request_stream(
            HOURLY_METRICS.name, self.feeds, self.store, *fields
        )
        stream = (
            with_defaults(requests).where(retention_filter).select(EVENT_TIME, *fields)
        )
        for_each_batch(
            stream, HOURLY_METRICS.name, self.store, self.settings, self._add
        )
        return self

    def _add(self, rows: DataFrame, batch_id: int) -> None:
        if days := self.requests.add(rows, batch_id):
            requests = self._settled(days)
            if batch_id > 0:
                requests = semi_join_null_safe(
                    requests,
                    _get_distinct_hourly_keys(self.requests.batch(batch_id, *days)),
                    _HOURLY_KEYS,
                )
            self._store(compute_hourly_metrics(requests), days)

    def _move_lookback(self) -> None:
        """Advance the lookback window, saving ``as_of`` last so an interrupted run is retried."""
        as_of = self.settings.as_of
        metadata_key = f"{HOURLY_METRICS.name}.as_of"
        prev_as_of = datetime.fromisoformat(
            self.store.note(metadata_key) or as_of.isoformat()
        )
        if as_of < prev_as_of:
            raise ValueError(
                f"the stored metrics are as of {prev_as_of} and cannot go back to {as_of}"
            )
        if as_of > prev_as_of:
            old = replace(self.settings, as_of=prev_as_of).settled
            new = self.settings.settled
            expired = Period(end=new.widened_to(DAY).start)
            for table in (self.requests, self.hourly, self.daily):
                table.delete(expired)
            boundary_periods = (Period(old.start, new.start), Period(old.end, new.end))
            days = merge_periods(period.widened_to(DAY) for period in boundary_periods)
            affected_keys = _get_distinct_hourly_keys(
                self.requests.entries(*boundary_periods)
            )
            metrics = compute_hourly_metrics(
                semi_join_null_safe(self._settled(days), affected_keys, _HOURLY_KEYS)
            )
            self._store(
                metrics.unionByName(affected_keys, allowMissingColumns=True), days
            )
        self.store.set_note(metadata_key, as_of.isoformat())

    def _settled(self, days: Sequence[Period]) -> DataFrame:
        requests = self.requests.read(*days).where(
            self.settings.settled.contains(EVENT_TIME)
        )
        return requests.withColumn("hour_bucket", utc_hour())

    def _store(self, cells: DataFrame, days: Sequence[Period]) -> None:
        self.hourly.add(cells)
        self.daily.replace(build_daily_service_summary(self.hourly.read(*days)), days)


def _get_distinct_hourly_keys(requests: DataFrame) -> DataFrame:
    return requests.select(utc_hour().alias("hour_bucket"), *CALLER).distinct()
