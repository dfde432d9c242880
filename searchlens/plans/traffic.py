"""Reports on service traffic and user activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import executive, rollups, sketches, traffic
from searchlens.operators.requests import (
    ATTRIBUTE_KEYS,
    CALLER,
    LATENCY,
    OUTCOME,
    QUERY,
    ROLE,
    SERVICE,
    USER,
)
from searchlens.periods import DAY
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = [
    "kpi_summary",
    "user_activity",
    "daily_trends",
    "hourly_volume",
    "daily_volume",
    "top_queries",
    "service_registry",
    "adoption_trend",
    "tenant_metrics",
    "weekly_service_summary",
    "monthly_year_over_year",
    "approx_active_users",
    "approx_frequent_queries",
]


def kpi_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five KPIs shown at the top of the dashboard."""
    requests = Feeds(spark, data_dir, settings).recent_requests(SERVICE, USER, *OUTCOME)
    return executive.kpi_summary(requests, settings.as_of)


def user_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return request volume, latency and errors per user and role for the last week."""
    requests = Feeds(spark, data_dir, settings).recent_requests(USER, ROLE, *OUTCOME)
    return traffic.user_activity(requests)


def daily_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily requests, users, latency and errors per service for the last week."""
    requests = Feeds(spark, data_dir, settings).recent_requests(SERVICE, USER, *OUTCOME)
    return traffic.daily_trends(requests)


def hourly_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count requests per hour and service over the last week, for capacity planning."""
    requests = Feeds(spark, data_dir, settings).requests(
        settings.recent, fields=[SERVICE]
    )
    return traffic.hourly_volume(requests)


def daily_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count requests per day over the last week."""
    requests = Feeds(spark, data_dir, settings).request_times(settings.recent)
    return traffic.daily_volume(requests)


def top_queries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 20 most frequent search queries from the last day."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.requests(settings.last(DAY), fields=[QUERY, LATENCY])
    return traffic.top_queries(requests)


def service_registry(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every service that has ever received traffic and whether it is now inactive."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(
        settings.history, fields=[*ATTRIBUTE_KEYS, LATENCY]
    )
    return traffic.service_registry(requests, settings.as_of)


def adoption_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return weekly requests, users and services over three months, with week-over-week growth."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.requests(settings.last_months(3), fields=[SERVICE, USER])
    return traffic.adoption_trend(requests)


def tenant_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return daily usage, latency and errors per tenant and service for the last month."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(
        settings.last_months(1), fields=[*CALLER, *OUTCOME]
    )
    return traffic.tenant_metrics(requests)


def weekly_service_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up hourly and daily metrics into a weekly executive summary per service.

    Requests still within the late-arrival grace period are excluded.
    """
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(settings.settled, fields=[*CALLER, *OUTCOME])
    hourly = rollups.compute_hourly_metrics(requests, count_queries=False)
    return rollups.weekly_service_summary(rollups.build_daily_service_summary(hourly))


def monthly_year_over_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each service's monthly metrics from the rollup archive year over year."""
    return rollups.monthly_year_over_year(
        Feeds(spark, data_dir, settings).read("rollup_archive")
    )


def approx_active_users(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct users and queries per service by day, week and month."""
    requests = Feeds(spark, data_dir, settings).requests(fields=[SERVICE, USER, QUERY])
    return sketches.approx_active_users(requests)


def approx_frequent_queries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate which queries account for at least 0.1% of searches over the full history."""
    requests = Feeds(spark, data_dir, settings).requests(fields=[QUERY])
    return sketches.approx_frequent_queries(requests)
