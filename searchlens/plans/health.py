"""Reports on event log data quality and monitoring pipeline health."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import (
    check_runs,
    freshness,
    health,
    log_quality,
    rollups,
    traffic,
)
from searchlens.operators.requests import SERVICE, STATUS, find_malformed_numbers
from searchlens.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    WEEK,
    Period,
    as_utc,
    floor_timestamp,
)
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = [
    "event_data_quality",
    "schema_drift",
    "new_event_fields",
    "strict_parse_rejects",
    "late_arrival_report",
    "rollup_drift",
    "freshness_status",
    "health_checks",
    "latest_check_failures",
    "check_trend",
    "platform_health_score",
]

# Interval between streaming runs. Events that arrived since the last run are still unprocessed.
STREAM_INTERVAL = 5 * MINUTE


def event_data_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Grade each hour of the last day by how many events are missing required keys."""
    events = Feeds(spark, data_dir, settings).events(settings.last(DAY))
    return log_quality.event_data_quality(events, settings.log_format)


def schema_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether the latest 100 requests still contain the keys the reports require."""
    events = Feeds(spark, data_dir, settings).events(settings.last(HOUR))
    return log_quality.schema_drift(events, settings.log_format)


def new_event_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return attribute keys seen in the last day but not in the preceding week."""
    events = Feeds(spark, data_dir, settings).events(settings.last(DAY + WEEK))
    return log_quality.new_event_fields(events, settings.as_of, settings.log_format)


def strict_parse_rejects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return malformed numeric values from the last week that would fail strict parsing."""
    events = Feeds(spark, data_dir, settings).events(settings.recent)
    return find_malformed_numbers(events, settings.log_format)


def late_arrival_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count requests that arrived too late for the grace period and for the nightly rollup."""
    requests = Feeds(spark, data_dir, settings).requests(fields=[SERVICE])
    return traffic.count_late_arrivals(requests, settings.settle_time)


def rollup_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check the last week's complete days for missing or mismatched rollup archive counts."""
    feeds = Feeds(spark, data_dir, settings)
    days = Period(
        floor_timestamp(settings.recent.start, DAY),
        floor_timestamp(settings.as_of, DAY),
    )
    archive = feeds.read("rollup_archive").where(days.touches("metric_date"))
    return rollups.rollup_drift(feeds.requests(days, fields=[SERVICE, STATUS]), archive)


def freshness_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each service's latest index snapshot and whether the index is stale."""
    return freshness.freshness_status(Feeds(spark, data_dir, settings).snapshots())


def health_checks(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    consumed_through: datetime | None = None,
) -> DataFrame:
    """Check nightly rollup freshness, request freshness and stream lag.

    ``consumed_through`` is when the stream last caught up. It defaults to one
    ``STREAM_INTERVAL`` before ``as_of``.
    """
    feeds = Feeds(spark, data_dir, settings)
    consumed_through = as_utc(consumed_through or settings.as_of - STREAM_INTERVAL)
    lag_period = Period(consumed_through + MICROSECOND, settings.history.end)
    archive = feeds.read("rollup_archive")
    requests = feeds.newest_request_times()
    checks = health.check_data_freshness(archive, requests, settings.as_of)
    return checks.unionByName(
        health.check_stream_lag(feeds.arrivals(lag_period), settings.as_of)
    )


def latest_check_failures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the failed checks from the most recently started self-check run."""
    return check_runs.get_latest_failures(
        Feeds(spark, data_dir, settings).read("check_results")
    )


def check_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily self-check pass rates for the last month."""
    runs = check_runs.summarize_runs(
        Feeds(spark, data_dir, settings).read("check_results")
    )
    return check_runs.check_trend(runs, settings.last_months(1))


def platform_health_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute an overall platform grade from self-check results and pipeline health checks."""
    feeds = Feeds(spark, data_dir, settings)
    return health.platform_health_score(
        feeds.recent_requests(SERVICE),
        feeds.read("check_results"),
        health_checks(spark, data_dir, settings),
        settings.as_of,
    )
