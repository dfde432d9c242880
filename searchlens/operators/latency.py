"""Service latency metrics and slow request reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    map_from_entries,
    struct,
)

from searchlens.functions.exact import percent
from searchlens.functions.labels import label_by_threshold
from searchlens.functions.times import EVENT_TIME, utc_hour
from searchlens.operators.ranking import get_top_n
from searchlens.operators.requests import CALLER, LATENCY
from searchlens.operators.tallies import (
    PERCENTILES,
    error_count,
    error_rate,
    latency_percentile,
    max_latency,
    mean_latency,
    request_count,
    build_histograms,
)

SERVICE_HOUR_KEYS = ("service_name", "hour_bucket")

# Exclusive lower latency bound for each label, in milliseconds.
LATENCY_CLASSES = {
    "LOW (500ms-1s)": 500,
    "MEDIUM (1-3s)": 1000,
    "HIGH (3-5s)": 3000,
    "CRITICAL (>5s)": 5000,
}
FASTEST_CLASS = "FAST (<500ms)"
P95_HEALTH_THRESHOLDS = {"ACCEPTABLE": 1000, "DEGRADED": 1500, "CRITICAL": 3000}


def filter_valid_latency(requests: DataFrame) -> DataFrame:
    """Return requests with a measured latency (greater than 0)."""
    return requests.where(col(LATENCY) > 0)


def service_hourly_metrics(requests: DataFrame) -> DataFrame:
    """Aggregate traffic, latency percentiles and error rate per service and hour."""
    histograms = build_histograms(
        requests.withColumn("hour_bucket", utc_hour()), SERVICE_HOUR_KEYS
    )
    return histograms.groupBy(*SERVICE_HOUR_KEYS).agg(
        request_count().alias("request_count"),
        mean_latency().alias("avg_latency_ms"),
        *(
            latency_percentile(percentile).alias(f"p{percentile}_latency_ms")
            for percentile in (50, 95, 99)
        ),
        max_latency().alias("max_latency_ms"),
        error_count().alias("error_count"),
        error_rate().alias("error_rate_pct"),
    )


def latency_analysis(
    requests: DataFrame,
    fast_threshold_ms: int = 1000,
    critical_threshold_ms: int = 3000,
) -> DataFrame:
    """Compute latency percentiles, bucket counts and a health label per service and hour.

    Requests without a valid latency are excluded.
    """
    latency = col(LATENCY)
    histograms = build_histograms(
        filter_valid_latency(requests).withColumn("hour_bucket", utc_hour()),
        SERVICE_HOUR_KEYS,
    )
    hourly_metrics = histograms.groupBy(*SERVICE_HOUR_KEYS).agg(
        request_count().alias("request_count"),
        mean_latency(2).alias("avg_latency_ms"),
        *(
            latency_percentile(percentile).alias(f"p{percentile}_ms")
            for percentile in PERCENTILES
        ),
        max_latency().alias("max_latency_ms"),
        request_count(latency > critical_threshold_ms).alias("critical_slow_count"),
        request_count(latency.between(fast_threshold_ms, critical_threshold_ms)).alias(
            "medium_slow_count"
        ),
        request_count(latency < fast_threshold_ms).alias("fast_count"),
    )
    return hourly_metrics.withColumns(
        {
            "pct_critical_slow": percent("critical_slow_count", "request_count"),
            "latency_health": label_by_threshold(
                "p95_ms", P95_HEALTH_THRESHOLDS, "HEALTHY"
            ),
        }
    )


def latency_pivot(hourly_metrics: DataFrame, cells: int = 168) -> DataFrame:
    """Pivot the latest ``cells`` rows of ``latency_analysis`` into a service-to-p95 map per hour.

    Unlike pivoted columns, a map keeps the schema stable as services are added or removed, and
    distinguishes service names that differ only in case.
    """
    latest_metrics = get_top_n(hourly_metrics, cells, "-hour_bucket", "service_name")
    entries = array_sort(collect_list(struct("service_name", "p95_ms")))
    return (
        latest_metrics.where(col("service_name").isNotNull())
        .groupBy("hour_bucket")
        .agg(map_from_entries(entries).alias("p95_by_service"))
    )


def latency_buckets(requests: DataFrame) -> DataFrame:
    """Return requests with a valid latency, each labeled with its latency bucket."""
    bucket = label_by_threshold(LATENCY, LATENCY_CLASSES, FASTEST_CLASS).alias(
        "latency_bucket"
    )
    return filter_valid_latency(requests).select(
        "service_name", "user_name", EVENT_TIME, LATENCY, bucket, "query_text"
    )


def slow_requests(requests: DataFrame, threshold_ms: int = 2000) -> DataFrame:
    """Return requests whose latency exceeds ``threshold_ms``."""
    slow_df = requests.where(col(LATENCY) > threshold_ms)
    return slow_df.select(EVENT_TIME, *CALLER, "query_text", LATENCY, "result_limit")


def slowest_requests(requests: DataFrame, n: int = 25) -> DataFrame:
    """Rank the ``n`` slowest requests, breaking ties by earliest event time."""
    identity_columns = (EVENT_TIME, "service_name", "user_name", "query_text")
    latencies = requests.select(*identity_columns, col(LATENCY).alias("latency_ms"))
    return get_top_n(latencies, n, "-latency_ms", *identity_columns)
