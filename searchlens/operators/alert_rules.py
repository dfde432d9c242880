"""Alert rules evaluated at a single point in time.

Each rule takes the rows in its evaluation window and returns metrics with ``entity``, ``observed``
and ``threshold`` columns. A rule fires when the observed value strictly exceeds the threshold.
Platform-wide rules return a single row with a null entity.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, count_if, lit, when

from searchlens.functions.labels import null_as_false
from searchlens.operators.behavior import (
    ABUSE_KEYS,
    ABUSE_RATE_THRESHOLDS,
    abuse_detection,
)
from searchlens.operators.check_runs import HAS_FAILURES
from searchlens.operators.freshness import STALE
from searchlens.operators.health import CRITICAL
from searchlens.operators.requests import LATENCY, is_error
from searchlens.operators.tallies import latency_percentile, build_histograms

# Default thresholds for the built-in alerts.
SLOW_THRESHOLD_MS = 3000
MAX_SLOW_REQUESTS = 5
MAX_P95_MS = 3000
MAX_ERROR_RATE_PCT = 5
MIN_REQUESTS_FOR_RATE = 10
MAX_HOURLY_REQUESTS = 10_000
MAX_VOLUME_RATIO = 3
RATIO_BASELINE_HOURS = 24
MAX_DAILY_CREDITS = 10


def exceeds_threshold() -> Column:
    """Return whether the observed value exceeds the threshold, or false if either is null."""
    return null_as_false(col("observed") > col("threshold"))


def count_breaching_entities(metrics: DataFrame) -> DataFrame:
    """Count the entities that exceed their threshold, as a single metric with a threshold of 0."""
    return metrics.agg(*_build_metric_columns(count_if(exceeds_threshold()), 0))


def check_slow_requests(
    requests: DataFrame,
    slow_ms: int = SLOW_THRESHOLD_MS,
    threshold: int = MAX_SLOW_REQUESTS,
) -> DataFrame:
    """Count the requests that took longer than ``slow_ms``."""
    return requests.agg(
        *_build_metric_columns(count_if(col(LATENCY) > slow_ms), threshold)
    )


def service_p95(requests: DataFrame, threshold_ms: float = MAX_P95_MS) -> DataFrame:
    """Compute the p95 latency per service."""
    by_service = build_histograms(requests, ["service_name"]).groupBy("service_name")
    p95 = by_service.agg(latency_percentile(95).alias("p95"))
    return p95.select(
        *_build_metric_columns(col("p95"), threshold_ms, col("service_name"))
    )


def check_error_rate(
    requests: DataFrame, threshold_pct: float = MAX_ERROR_RATE_PCT, needs_over: int = 0
) -> DataFrame:
    """Compute the unrounded error rate, or null if there are at most ``needs_over`` requests."""
    rate = when(count("*") > needs_over, count_if(is_error()) * 100 / count("*"))
    return requests.agg(*_build_metric_columns(rate, threshold_pct))


def check_request_volume(
    requests: DataFrame, threshold: Column | int = MAX_HOURLY_REQUESTS
) -> DataFrame:
    """Count all requests. The threshold may be a scalar subquery."""
    volume = requests.agg(count("*").alias("requests"))
    return volume.select(*_build_metric_columns(col("requests"), threshold))


def check_volume_ratio(
    requests: DataFrame,
    baseline_requests: DataFrame,
    ratio: float = MAX_VOLUME_RATIO,
    baseline_hours: int = RATIO_BASELINE_HOURS,
) -> DataFrame:
    """Compare one hour's request count with ``ratio`` times the baseline hourly average."""
    return check_request_volume(
        requests, baseline_requests.agg(count("*") * ratio / baseline_hours).scalar()
    )


def check_volume_against_baseline(
    requests: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Compare one hour's volume with the single ``volume_baseline`` row for its weekday and hour."""
    return check_request_volume(
        requests, baseline.agg(F.max("spike_threshold")).scalar()
    )


def check_user_volume(
    requests: DataFrame, threshold: int = MAX_HOURLY_REQUESTS
) -> DataFrame:
    """Count the requests per user."""
    user_counts = requests.groupBy("user_name").agg(count("*").alias("requests"))
    return user_counts.select(
        *_build_metric_columns(col("requests"), threshold, col("user_name"))
    )


def check_caller_peak_rate(
    requests: DataFrame, thresholds: Mapping[str, int] = ABUSE_RATE_THRESHOLDS
) -> DataFrame:
    """Compare each caller's peak requests per minute with the lowest abuse threshold."""
    caller_key = concat_ws("/", *(coalesce(key, lit("")) for key in ABUSE_KEYS))
    caller_stats = abuse_detection(requests, thresholds)
    return caller_stats.select(
        *_build_metric_columns(col("peak_rpm"), min(thresholds.values()), caller_key)
    )


def check_stale_indexes(freshness: DataFrame) -> DataFrame:
    """Report 1 for each service whose ``freshness_status`` is stale, otherwise 0."""
    is_stale = col("freshness_status") == STALE
    return freshness.select(*_build_metric_columns(is_stale, 0, col("service_name")))


def check_critical_health(health: DataFrame) -> DataFrame:
    """Report 1 for each monitoring health check with critical status, otherwise 0."""
    return health.select(
        *_build_metric_columns(col("health_status") == CRITICAL, 0, col("check_name"))
    )


def check_run_failures(runs: DataFrame) -> DataFrame:
    """Report the failed check count for each self-check run with failures."""
    failed_runs = runs.where(col("overall_status") == HAS_FAILURES)
    return failed_runs.select(
        *_build_metric_columns(col("failed_tests"), 0, col("suite_run_id"))
    )


def credits_used(
    metering: DataFrame, threshold: float = MAX_DAILY_CREDITS
) -> DataFrame:
    """Sum the compute credits used. The total is null if there is no metering data."""
    return metering.agg(*_build_metric_columns(F.sum("credits_used"), threshold))


def check_no_traffic(requests: DataFrame) -> DataFrame:
    """Report 1 if there are no requests, otherwise 0."""
    return requests.agg(*_build_metric_columns(count("*") == 0, 0))


def _build_metric_columns(
    observed: Column, threshold: Column | float, entity: Column | None = None
) -> tuple[Column, Column, Column]:
    return (
        lit(entity).cast("string").alias("entity"),
        observed.cast("double").alias("observed"),
        lit(threshold).cast("double").alias("threshold"),
    )
