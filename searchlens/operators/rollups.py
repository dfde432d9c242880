"""Hourly, daily, weekly and monthly rollups kept beyond the event log's retention period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    month,
    trunc,
    try_divide,
    when,
    year,
)

from searchlens.functions.exact import INTEGER_DECIMAL, percent, rounded_mean
from searchlens.functions.labels import first_matching_label
from searchlens.functions.times import utc_date, utc_hour
from searchlens.operators.alert_rules import SLOW_THRESHOLD_MS
from searchlens.operators.requests import CALLER, LATENCY, QUERY, is_error
from searchlens.operators.tallies import (
    distinct_count,
    error_count,
    error_rate,
    latency_percentile,
    aggregate_small_groups,
    max_latency,
    mean_latency,
    request_count,
    build_histograms,
    preaggregate_large_groups,
)


def build_user_daily_rollup(requests: DataFrame) -> DataFrame:
    """Aggregate traffic, latency, errors and distinct queries by day, service, user and role."""
    df = requests.withColumn("metric_date", utc_date())
    daily = _compute_caller_metrics(
        df, "metric_date", "total_requests", "p{}_latency_ms", [QUERY]
    )
    return daily.withColumn("max_latency_ms", col("max_latency_ms").cast("double"))


def compute_hourly_metrics(
    requests: DataFrame, count_queries: bool = True
) -> DataFrame:
    """Aggregate traffic, latency, errors and distinct queries by hour, service, user and role.

    Downstream summaries do not need ``unique_queries``; omitting it avoids shuffling query text.
    """
    df = requests.withColumn("hour_bucket", utc_hour())
    distinct_cols = [QUERY] if count_queries else []
    return _compute_caller_metrics(
        df, "hour_bucket", "request_count", "p{}_ms", distinct_cols
    )


def build_priced_rollup(
    requests: DataFrame, prices: DataFrame, fallback_rate: float | None = None
) -> DataFrame:
    """Aggregate traffic, latency, errors and estimated credits by day and service.

    ``prices`` comes from ``get_daily_prices``. A day without a rate is priced at ``fallback_rate``,
    or gets null credits if there is no fallback.
    """
    keys = ("metric_date", "service_name")
    daily = (
        build_histograms(
            requests.withColumn("metric_date", utc_date()), keys, distinct=["user_name"]
        )
        .groupBy(*keys)
        .agg(
            request_count().alias("total_requests"),
            count("user_name").alias("unique_users"),
            mean_latency(2).alias("avg_latency_ms"),
            latency_percentile(95).alias("p95_latency_ms"),
            error_count().alias("error_count"),
            error_rate().alias("error_rate_pct"),
        )
    )
    credits = col("total_requests") * coalesce("credit_per_req", lit(fallback_rate))
    # Prices have one row per calendar day, so the broadcast does not grow with data volume.
    priced = daily.join(broadcast(prices), "metric_date", "left")
    return priced.select(*daily.columns, credits.alias("total_estimated_credits"))


def build_daily_service_summary(hourly: DataFrame) -> DataFrame:
    """Roll up ``compute_hourly_metrics`` by day and service. Mean latency is unweighted."""
    daily = hourly.groupBy(
        utc_date("hour_bucket").alias("day_bucket"), "service_name"
    ).agg(
        F.sum("request_count").alias("daily_requests"),
        count_distinct("user_name").alias("daily_active_users"),
        rounded_mean("avg_latency_ms", 2).alias("avg_latency_ms"),
        F.max("p95_ms").alias("peak_p95_ms"),
        F.sum("error_count").alias("daily_errors"),
    )
    return daily.withColumn(
        "daily_error_rate_pct", percent("daily_errors", "daily_requests")
    )


def weekly_service_summary(daily: DataFrame) -> DataFrame:
    """Roll up ``build_daily_service_summary`` by week. Daily users are summed, giving user-days."""
    weekly = daily.groupBy(
        trunc("day_bucket", "week").alias("week_start"), "service_name"
    ).agg(
        F.sum("daily_requests").alias("weekly_requests"),
        F.sum("daily_active_users").alias("weekly_active_users"),
        rounded_mean("avg_latency_ms", 2).alias("avg_latency_ms"),
        F.max("peak_p95_ms").alias("peak_p95_ms"),
        F.sum("daily_errors").alias("weekly_errors"),
    )
    return weekly.withColumn(
        "weekly_error_rate_pct", percent("weekly_errors", "weekly_requests")
    )


def monthly_year_over_year(archive: DataFrame) -> DataFrame:
    """Roll up ``build_user_daily_rollup`` by month and service, with year-over-year growth."""
    requests = col("total_requests")
    latency = col("avg_latency_ms")
    total_weight = F.sum(when(latency.isNotNull(), requests))
    monthly = archive.groupBy(
        trunc("metric_date", "month").alias("month_start"), "service_name"
    ).agg(
        F.sum(requests).alias("monthly_requests"),
        F.sum("error_count").alias("monthly_errors"),
        count_distinct("user_name").alias("unique_users"),
        try_divide(F.sum(latency * requests), total_weight).alias("avg_latency_ms"),
    )
    prior_year_window = (
        Window.partitionBy("service_name", month("month_start"))
        .orderBy(year("month_start"))
        .rangeBetween(-1, -1)
    )
    prior = col("prior_year_requests")
    return monthly.withColumn(
        "prior_year_requests", F.max("monthly_requests").over(prior_year_window)
    ).withColumn(
        "yoy_growth_pct", try_divide((col("monthly_requests") - prior) * 100, prior)
    )


def rollup_drift(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Reconcile archived rollup counts against the current event log, by day and service.

    Drift occurs when events arrive after a day's nightly run, or that run was missed or failed.
    """
    logged = requests.groupBy(utc_date().alias("metric_date"), "service_name").agg(
        count("*").alias("logged_requests"), count_if(is_error()).alias("logged_errors")
    )
    stored = archive.select(
        "metric_date",
        "service_name",
        col("total_requests").alias("stored_requests"),
        col("error_count").alias("stored_errors"),
    )
    count_cols = (
        "logged_requests",
        "stored_requests",
        "logged_errors",
        "stored_errors",
    )
    drift_rules = [
        ("NOT_STORED", col("stored_requests").isNull()),
        ("NOT_LOGGED", col("logged_requests").isNull()),
        ("DIFFERS", col("logged_requests") != col("stored_requests")),
        ("DIFFERS", col("logged_errors") != col("stored_errors")),
    ]
    return (
        logged.unionByName(stored, allowMissingColumns=True)
        .groupBy("metric_date", "service_name")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn("drift_status", first_matching_label(drift_rules, "MATCHED"))
    )


def compute_partial_totals(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-group counts, sums and maxima that can be merged across batches."""
    return requests.groupBy(*keys).agg(
        count("*").alias("request_count"),
        count(LATENCY).alias("timed_count"),
        F.sum(col(LATENCY).cast(INTEGER_DECIMAL)).alias("latency_total"),
        F.max(LATENCY).alias("max_latency_ms"),
        count_if(is_error()).alias("error_count"),
        count_if(col(LATENCY) > SLOW_THRESHOLD_MS).alias("slow_count"),
    )


def combine_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``compute_partial_totals`` results per group and add mean latency and error rate."""
    sum_cols = (
        "request_count",
        "timed_count",
        "latency_total",
        "error_count",
        "slow_count",
    )
    merged = totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in sum_cols),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )
    return merged.withColumns(
        {
            "avg_latency_ms": try_divide(
                col("latency_total").cast("double"), "timed_count"
            ),
            "error_rate_pct": percent("error_count", "request_count"),
        }
    )


def _compute_caller_metrics(
    df: DataFrame,
    time_col: str,
    count_col: str,
    percentile_fmt: str,
    distinct_cols: Sequence[str],
) -> DataFrame:
    keys = (time_col, *CALLER)
    return aggregate_small_groups(
        (
            preaggregate_large_groups(df, keys, distinct_cols)
            if distinct_cols
            else build_histograms(df, keys)
        ),
        keys,
        request_count().alias(count_col),
        mean_latency(2).alias("avg_latency_ms"),
        *(
            latency_percentile(pct).alias(percentile_fmt.format(pct))
            for pct in (50, 95, 99)
        ),
        max_latency().alias("max_latency_ms"),
        error_count().alias("error_count"),
        error_rate().alias("error_rate_pct"),
        *(distinct_count(column).alias("unique_queries") for column in distinct_cols),
    )
