"""Evaluate services against their SLA targets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, unix_seconds

from searchlens.functions.labels import first_matching_label
from searchlens.functions.times import EVENT_TIME, shift_timestamp, utc_hour
from searchlens.operators.requests import is_error
from searchlens.operators.tallies import (
    error_rate,
    latency_percentile,
    request_count,
    build_histograms,
)
from searchlens.periods import HOUR, Period

SLA_KEY = ("service_name", "sla_metric")
SEVERITIES = ("info", "warning", "critical")
BREACHED = "BREACHED"
COMPLIANT = "COMPLIANT"

# Default targets for a new deployment: (service, metric, threshold, severity).
DEFAULT_SLAS = (
    ("product_search", "p95_latency_ms", 1500.0, "warning"),
    ("product_search", "p99_latency_ms", 3000.0, "critical"),
    ("product_search", "error_rate_pct", 1.0, "critical"),
    ("knowledge_base_search", "p95_latency_ms", 2000.0, "warning"),
    ("knowledge_base_search", "p99_latency_ms", 5000.0, "critical"),
    ("knowledge_base_search", "error_rate_pct", 2.0, "critical"),
)


def sla_compliance(
    requests: DataFrame, slas: DataFrame, unmeasured: str = COMPLIANT
) -> DataFrame:
    """Return the current value and compliance status of each SLA target.

    A target with no value, because its service had no traffic or its metric is unknown, gets the
    status ``unmeasured``. Pass a status such as ``NO_DATA`` to avoid reporting it as compliant.
    """
    current_value = col("current_value")
    status_rules = [
        (BREACHED, current_value > col("threshold_value")),
        (unmeasured, current_value.isNull()),
    ]
    return slas.join(
        _compute_sla_metrics(requests, ["service_name"]), list(SLA_KEY), "left"
    ).select(
        *SLA_KEY,
        "threshold_value",
        "severity",
        current_value,
        first_matching_label(status_rules, COMPLIANT).alias("sla_status"),
    )


def sla_breaches(compliance: DataFrame) -> DataFrame:
    """Filter ``sla_compliance`` output to breached targets for the operations dashboard."""
    return compliance.where(col("sla_status") == BREACHED)


def sla_breach_episodes(requests: DataFrame, slas: DataFrame) -> DataFrame:
    """Return one row per run of consecutive clock hours in which a target was breached."""
    target_keys = (*SLA_KEY, "threshold_value")
    hourly_metrics = _compute_sla_metrics(
        requests.withColumn("hour", utc_hour()), ["service_name", "hour"]
    )
    breaches = hourly_metrics.join(
        slas.select(*target_keys).distinct(), list(SLA_KEY)
    ).where(col("current_value") > col("threshold_value"))
    # Gaps and islands: the hour minus its row number is constant across consecutive hours.
    row_number = F.row_number().over(Window.partitionBy(*target_keys).orderBy("hour"))
    episode_id = unix_seconds("hour") - row_number * HOUR.seconds
    return (
        breaches.withColumn("episode", episode_id)
        .groupBy(*target_keys, "episode")
        .agg(
            F.min("hour").alias("episode_start"),
            shift_timestamp(F.max("hour"), HOUR).alias("episode_end"),
            count("*").alias("breached_hours"),
            F.max("current_value").alias("worst_value"),
            F.sum("request_count").alias("request_count"),
        )
        .drop("episode")
    )


def compute_error_budgets(
    requests: DataFrame, slas: DataFrame, latest_period: Period
) -> DataFrame:
    """Compute each service's error budget consumption against its strictest error-rate target.

    ``burn_rate`` is the error rate in ``latest_period`` as a multiple of the target. A value
    above 1 means the budget is consumed faster than new traffic replenishes it.
    """
    targets = (
        slas.where(
            (col("sla_metric") == "error_rate_pct") & col("threshold_value").isNotNull()
        )
        .groupBy("service_name")
        .agg(F.min("threshold_value").alias("target_pct"))
    )
    in_latest_period = latest_period.contains(EVENT_TIME)
    service_counts = requests.groupBy("service_name").agg(
        count("*").alias("request_count"),
        count_if(is_error()).alias("error_count"),
        count_if(in_latest_period).alias("latest_requests"),
        count_if(in_latest_period & is_error()).alias("latest_errors"),
    )

    def allowed_errors(count_column: str) -> Column:
        return col(count_column) * col("target_pct") / 100

    status_rules = [
        ("EXHAUSTED", col("error_count") > allowed_errors("request_count")),
        ("BURNING", col("latest_errors") > allowed_errors("latest_requests")),
    ]
    return service_counts.join(targets, "service_name").select(
        "service_name",
        "target_pct",
        "request_count",
        "error_count",
        allowed_errors("request_count").alias("allowed_errors"),
        try_divide(col("error_count") * 100, allowed_errors("request_count")).alias(
            "budget_used_pct"
        ),
        try_divide("latest_errors", allowed_errors("latest_requests")).alias(
            "burn_rate"
        ),
        first_matching_label(status_rules, "WITHIN_BUDGET").alias("budget_status"),
    )


def _compute_sla_metrics(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per group and supported SLA metric, with its ``current_value``."""
    metrics = {
        "p95_latency_ms": latency_percentile(95),
        "p99_latency_ms": latency_percentile(99),
        "error_rate_pct": error_rate(),
    }
    group_metrics = (
        build_histograms(requests, keys)
        .groupBy(*keys)
        .agg(
            request_count().alias("request_count"),
            *(expr.alias(name) for name, expr in metrics.items()),
        )
    )
    return group_metrics.unpivot(
        [*keys, "request_count"], list(metrics), "sla_metric", "current_value"
    )
