"""Health checks for the monitoring pipeline."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from searchlens.functions.exact import percent
from searchlens.functions.labels import first_matching_label, label_by_threshold
from searchlens.functions.times import (
    EVENT_TIME,
    day_start,
    count_hour_boundaries,
    utc_date,
)
from searchlens.operators.check_runs import get_latest_run
from searchlens.periods import DAY, Period

HEALTHY = "HEALTHY"
CRITICAL = "CRITICAL"
CAUGHT_UP = "CAUGHT_UP"

# Status thresholds, in hour boundaries crossed since the latest rollup date and the latest request.
ROLLUP_AGE_THRESHOLDS = {"STALE": 26, CRITICAL: 48}
EVENT_AGE_THRESHOLDS = {"WARNING": 1, CRITICAL: 2}

# Grade -> (minimum pass rate, minimum health percentage), ordered from best to worst.
PLATFORM_GRADES = {"EXCELLENT": (95, 80), "GOOD": (80, 50), "DEGRADED": (60, 0)}


def check_data_freshness(
    archive: DataFrame,
    requests: DataFrame,
    as_of: datetime,
    empty_status: str = HEALTHY,
) -> DataFrame:
    """Check the freshness of the nightly rollup and incoming requests, returning a row for each.

    A check on an empty table reports ``empty_status``.
    """

    def check_age(
        check_name: str,
        df: DataFrame,
        latest_time: Column,
        thresholds: Mapping[str, int],
    ) -> DataFrame:
        age_hours = count_hour_boundaries("newest", as_of)
        status = when(age_hours.isNull(), empty_status).otherwise(
            label_by_threshold(age_hours, thresholds, HEALTHY)
        )
        return df.agg(latest_time.alias("newest")).select(
            lit(check_name).alias("check_name"),
            utc_date("newest").alias("last_success_date"),
            age_hours.alias("hours_since_last_run"),
            status.alias("health_status"),
        )

    rollup_check = check_age(
        "DAILY_AGGREGATION",
        archive,
        day_start(F.max("metric_date")),
        ROLLUP_AGE_THRESHOLDS,
    )
    return rollup_check.unionByName(
        check_age("EVENT_FLOW", requests, F.max(EVENT_TIME), EVENT_AGE_THRESHOLDS)
    )


def check_stream_lag(pending_events: DataFrame, as_of: datetime) -> DataFrame:
    """Check whether the stream has unconsumed events, returning a single row."""
    status = when(count("*") > 0, "PENDING_DATA").otherwise(CAUGHT_UP)
    return pending_events.agg(
        lit("STREAM_LAG").alias("check_name"),
        lit(as_of.date()).alias("last_success_date"),
        lit(None).cast("long").alias("hours_since_last_run"),
        status.alias("health_status"),
    )


def platform_health_score(
    requests: DataFrame,
    test_results: DataFrame,
    health_checks: DataFrame,
    as_of: datetime,
    healthy_statuses: Collection[str] = (HEALTHY,),
) -> DataFrame:
    """Grade the platform from the latest self-check run and ``health_checks``.

    Traffic metrics are reported alongside the grade. The stream lag check never reports HEALTHY,
    so the top grade requires ``CAUGHT_UP`` in ``healthy_statuses``.
    """
    in_last_day = Period.last(as_of, DAY).contains(EVENT_TIME)
    traffic = requests.agg(
        count("*").alias("events_in_window"),
        count_distinct(when(in_last_day, col("service_name"))).alias("active_services"),
    )
    is_healthy = col("health_status").isin(*healthy_statuses)
    health_counts = health_checks.agg(
        struct(count_if(is_healthy).alias("healthy"), count("*").alias("total"))
    ).scalar()
    metrics = traffic.withColumns(
        {"run": get_latest_run(test_results), "health": health_counts}
    ).select(
        lit(as_of).alias("measured_at"),
        percent("run.passed", "run.total", 1).alias("test_pass_rate"),
        "events_in_window",
        "active_services",
        col("health.healthy").alias("healthy_checks"),
        col("health.total").alias("total_checks"),
        percent("health.healthy", "health.total", 0).alias("health_pct"),
    )
    grade_rules = (
        (
            grade,
            (col("test_pass_rate") >= min_pass_rate)
            & (col("health_pct") >= min_health_pct),
        )
        for grade, (min_pass_rate, min_health_pct) in PLATFORM_GRADES.items()
    )
    return metrics.withColumn(
        "overall_health_grade", first_matching_label(grade_rules, CRITICAL)
    )
