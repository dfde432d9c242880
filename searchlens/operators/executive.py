"""Executive KPIs and summary reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from searchlens.functions.exact import percent
from searchlens.functions.labels import first_matching_label, null_as_false
from searchlens.functions.times import EVENT_TIME
from searchlens.operators.check_runs import get_latest_run
from searchlens.operators.requests import LATENCY, is_error
from searchlens.operators.slas import BREACHED, COMPLIANT
from searchlens.operators.tallies import (
    error_rate,
    latency_percentile,
    mean_latency,
    request_count,
    build_histograms,
)
from searchlens.periods import DAY, Period

KPI_DESCRIPTIONS = {
    "TOTAL_REQUESTS_7D": "Searches served over the past week",
    "ERROR_RATE_24H": "Percentage of the past day's searches that failed",
    "P95_LATENCY_24H": "Milliseconds within which 95% of the past day's searches finished",
    "UNIQUE_USERS_7D": "People and programs that searched over the past week",
    "ACTIVE_SERVICES": "Services that took a search over the past day",
}


def kpi_summary(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the five KPIs as strings in a single pass over one week of requests."""
    in_last_24h = Period.last(as_of, DAY).contains(EVENT_TIME)
    kpi_input = requests.withColumns(
        {
            "active_service": when(in_last_24h, col("service_name")),
            LATENCY: when(in_last_24h & (col(LATENCY) > 0), col(LATENCY)),
        }
    )
    count_conditions = {
        "requests_today": in_last_24h,
        "errors_today": in_last_24h & is_error(),
    }
    histograms = build_histograms(
        kpi_input,
        [],
        distinct=["user_name", "active_service"],
        sums={
            name: null_as_false(flag).cast("long")
            for name, flag in count_conditions.items()
        },
    )
    error_pct = percent(F.sum("errors_today"), F.sum("requests_today"))
    metrics = {
        "TOTAL_REQUESTS_7D": request_count(),
        "ERROR_RATE_24H": error_pct.cast("decimal(5,2)"),
        "P95_LATENCY_24H": latency_percentile(95).cast("decimal(38,0)"),
        "UNIQUE_USERS_7D": count("user_name"),
        "ACTIVE_SERVICES": count("active_service"),
    }
    kpis = (
        struct(
            lit(name).alias("metric_name"),
            metrics[name].cast("string").alias("metric_value"),
            lit(description).alias("description"),
        )
        for name, description in KPI_DESCRIPTIONS.items()
    )
    return histograms.agg(array(*kpis).alias("kpis")).select(inline("kpis"))


def executive_report(
    requests: DataFrame,
    check_results: DataFrame,
    p95_target_ms: float = 1500,
    p99_target_ms: float = 3000,
    error_target_pct: float = 1,
    error_highlight_pct: float = 5,
) -> DataFrame:
    """Summarize traffic, latency, errors, SLA status and the latest self-check run in one row."""
    traffic = build_histograms(
        requests, [], distinct=["service_name", "user_name"]
    ).agg(
        request_count().alias("total_requests"),
        count("service_name").alias("distinct_services"),
        count("user_name").alias("distinct_users"),
        mean_latency(1).alias("avg_latency_ms"),
        error_rate(1).alias("error_rate_pct"),
        _get_compliance_status(latency_percentile(95) > p95_target_ms).alias(
            "p95_status"
        ),
        _get_compliance_status(latency_percentile(99) > p99_target_ms).alias(
            "p99_status"
        ),
        _get_compliance_status(error_rate(1) > error_target_pct).alias("error_status"),
        null_as_false(error_rate(1) > error_highlight_pct).alias("error_highlight"),
    )
    return traffic.withColumn("run", get_latest_run(check_results)).select(
        *traffic.columns,
        *(
            coalesce(f"run.{field}", lit(0)).alias(f"{field}_tests")
            for field in ("total", "passed", "failed")
        ),
        percent("run.passed", "run.total", 0).alias("pass_rate_pct"),
    )


def _get_compliance_status(exceeds_target: Column) -> Column:
    return first_matching_label([(BREACHED, exceeds_target)], COMPLIANT)
