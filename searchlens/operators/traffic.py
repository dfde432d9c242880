"""Traffic metrics and usage trends by user, tenant and service."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    unix_micros,
)

from searchlens.functions.exact import percent, rounded_mean
from searchlens.functions.labels import first_matching_label
from searchlens.functions.times import (
    EVENT_TIME,
    day_start,
    shift_timestamp,
    utc_date,
    utc_hour,
    utc_week,
)
from searchlens.operators.ranking import get_top_n
from searchlens.operators.requests import LATENCY, is_error
from searchlens.operators.tallies import (
    error_count,
    error_rate,
    latency_percentile,
    aggregate_small_groups,
    mean_latency,
    request_count,
    build_histograms,
)
from searchlens.periods import DAY, HOUR, MINUTE, WEEK

NIGHTLY_ROLLUP_TIME = 2 * HOUR + 15 * MINUTE


def user_activity(requests: DataFrame) -> DataFrame:
    """Aggregate volume, latency, errors and first and last request times per user and role."""
    return requests.groupBy("user_name", "role_name").agg(
        count("*").alias("total_requests"),
        avg(LATENCY).alias("avg_latency_ms"),
        F.max(LATENCY).alias("max_latency_ms"),
        count_if(is_error()).alias("error_count"),
        F.min(EVENT_TIME).alias("first_request"),
        F.max(EVENT_TIME).alias("last_request"),
    )


def daily_trends(requests: DataFrame) -> DataFrame:
    """Aggregate requests, distinct users, latency and errors per service and day."""
    return requests.groupBy("service_name", utc_date().alias("day_bucket")).agg(
        count("*").alias("daily_requests"),
        count_distinct("user_name").alias("unique_users"),
        avg(LATENCY).alias("avg_latency_ms"),
        count_if(is_error()).alias("daily_errors"),
    )


def hourly_volume(requests: DataFrame) -> DataFrame:
    """Count requests per hour and service, omitting hours with no traffic."""
    grouped = requests.groupBy(utc_hour().alias("hour_bucket"), "service_name")
    return grouped.agg(count("*").alias("requests"))


def daily_volume(requests: DataFrame) -> DataFrame:
    """Count requests per day across all services, omitting days with no traffic."""
    return requests.groupBy(utc_date().alias("day_bucket")).agg(
        count("*").alias("requests")
    )


def top_queries(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent query texts with their rank and mean latency."""
    query_stats = requests.groupBy("query_text").agg(
        count("*").alias("frequency"), avg(LATENCY).alias("avg_latency_ms")
    )
    return get_top_n(query_stats, limit, "-frequency", "query_text")


def service_registry(
    requests: DataFrame,
    as_of: datetime,
    low_activity_after: timedelta = DAY,
    inactive_after: timedelta = WEEK,
) -> DataFrame:
    """List every service in the request log with its usage totals and activity status."""
    service_stats = (
        requests.where(col("service_name").isNotNull())
        .groupBy("service_name", "database_name", "schema_name")
        .agg(
            F.min(EVENT_TIME).alias("first_seen"),
            F.max(EVENT_TIME).alias("last_seen"),
            count("*").alias("total_requests"),
            count_distinct("user_name").alias("unique_users"),
            count_distinct("role_name").alias("unique_roles"),
            rounded_mean(LATENCY, 2).alias("avg_latency_ms"),
        )
    )
    last_seen = col("last_seen")
    status_rules = [
        ("INACTIVE", last_seen < as_of - inactive_after),
        ("LOW_ACTIVITY", last_seen < as_of - low_activity_after),
    ]
    return service_stats.withColumn(
        "service_status", first_matching_label(status_rules, "ACTIVE")
    )


def adoption_trend(requests: DataFrame) -> DataFrame:
    """Count weekly requests, users and services, with growth over the previous week with traffic."""
    weekly_stats = requests.groupBy(utc_week().alias("week_start")).agg(
        count("*").alias("weekly_requests"),
        count_distinct("user_name").alias("weekly_active_users"),
        count_distinct("service_name").alias("services_used"),
    )
    # The unpartitioned window is safe because there is only one row per week.
    prev_week_requests = lag("weekly_requests").over(Window.orderBy("week_start"))
    growth = col("weekly_requests") - col("prev_week_requests")
    return weekly_stats.withColumn("prev_week_requests", prev_week_requests).withColumn(
        "wow_growth_pct", percent(growth, "prev_week_requests")
    )


def tenant_metrics(requests: DataFrame) -> DataFrame:
    """Aggregate usage, latency and errors per tenant (identified by role), service and day."""
    keys = ("tenant_identifier", "service_name", "usage_date")
    tenant_requests = requests.withColumns(
        {"tenant_identifier": col("role_name"), "usage_date": utc_date()}
    )
    return aggregate_small_groups(
        build_histograms(tenant_requests, keys, distinct=["user_name"]),
        keys,
        request_count().alias("daily_requests"),
        count("user_name").alias("active_users"),
        mean_latency(2).alias("avg_latency_ms"),
        latency_percentile(95).alias("p95_latency_ms"),
        error_count().alias("error_count"),
        error_rate().alias("error_rate_pct"),
    )


def count_late_arrivals(
    requests: DataFrame,
    read_buffer: timedelta,
    rollup_time: timedelta = NIGHTLY_ROLLUP_TIME,
) -> DataFrame:
    """Count late-arriving requests per day and service.

    A request misses the read buffer if its ingestion delay exceeds ``read_buffer``, and misses
    the nightly rollup if it arrives after ``rollup_time`` on the following day.
    """
    arrived_at = col("arrived_at")
    delay_seconds = (unix_micros(arrived_at) - unix_micros(EVENT_TIME)) / 1e6
    rollup_cutoff = shift_timestamp(day_start(utc_date()), DAY + rollup_time)
    return requests.groupBy(utc_date().alias("event_date"), "service_name").agg(
        count("*").alias("request_count"),
        count_if(arrived_at > shift_timestamp(EVENT_TIME, read_buffer)).alias(
            "beyond_buffer"
        ),
        count_if(arrived_at > rollup_cutoff).alias("missed_nightly"),
        F.max(delay_seconds).alias("max_delay_sec"),
    )
