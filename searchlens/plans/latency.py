"""Reports on service latency."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import freshness, latency, sketches
from searchlens.operators.requests import (
    CALLER,
    LATENCY,
    LIMIT,
    OUTCOME,
    QUERY,
    SERVICE,
    USER,
)
from searchlens.periods import DAY
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = [
    "service_hourly_metrics",
    "latency_analysis",
    "latency_pivot",
    "latency_buckets",
    "slow_requests",
    "slowest_requests",
    "latency_by_index_state",
    "approx_latency_percentiles",
]


def service_hourly_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hourly traffic, latency percentiles and error rate per service for the last week."""
    requests = Feeds(spark, data_dir, settings).recent_requests(SERVICE, *OUTCOME)
    return latency.service_hourly_metrics(requests)


def latency_analysis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return hourly latency percentiles, latency buckets and a health label per service."""
    requests = Feeds(spark, data_dir, settings).recent_requests(SERVICE, *OUTCOME)
    return latency.latency_analysis(requests)


def latency_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the latest hourly p95 latencies into an hour-by-service table for the dashboard."""
    return latency.latency_pivot(latency_analysis(spark, data_dir, settings))


def latency_buckets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a latency bucket to each request from the last week that has a response time."""
    requests = Feeds(spark, data_dir, settings).recent_requests(
        SERVICE, USER, QUERY, LATENCY
    )
    return latency.latency_buckets(requests)


def slow_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return requests from the last week that took more than two seconds."""
    requests = Feeds(spark, data_dir, settings).recent_requests(
        *CALLER, QUERY, LATENCY, LIMIT
    )
    return latency.slow_requests(requests)


def slowest_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 25 slowest requests from the last day."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.requests(
        settings.last(DAY), fields=[SERVICE, USER, QUERY, LATENCY]
    )
    return latency.slowest_requests(requests)


def latency_by_index_state(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the last week's latency and errors by index state to show the impact of staleness."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.requests(settings.recent, fields=[SERVICE, *OUTCOME])
    return freshness.latency_by_index_state(
        requests, feeds.snapshots(), settings.recent
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate latency percentiles per service by day, week and month over the full history."""
    requests = Feeds(spark, data_dir, settings).requests(fields=[SERVICE, LATENCY])
    return sketches.approx_latency_percentiles(requests)
