"""User search behavior: repeated queries, sessions, query quality and abuse detection."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    lit,
    nullif,
    pmod,
    try_divide,
    unix_micros,
    unix_seconds,
)

from searchlens.functions.exact import percent
from searchlens.functions.labels import first_matching_label, label_by_threshold
from searchlens.functions.text import fingerprint
from searchlens.functions.times import EVENT_TIME, utc_hour, utc_minute
from searchlens.operators.latency import SERVICE_HOUR_KEYS
from searchlens.operators.requests import LATENCY, MISSING_QUERY, is_error
from searchlens.operators.skew import with_frequency
from searchlens.operators.tallies import (
    error_count,
    latency_percentile,
    mean_latency,
    request_count,
    build_histograms,
)

ABUSE_KEYS = ("user_name", "role_name", "service_name")

# Rating thresholds, as the percentage of a query's requests that failed or had a result limit of 0.
QUERY_RATING_THRESHOLDS = {"NEEDS_IMPROVEMENT": 20, "POOR": 50}

# Abuse thresholds in requests per minute, and the recommended on-call action per classification.
ABUSE_RATE_THRESHOLDS = {"HIGH_RATE": 50, "CRITICAL_ABUSE": 100}
ABUSE_ACTIONS = {
    "NORMAL": "NO ACTION REQUIRED",
    "SUSTAINED_HIGH_VOLUME": "INVESTIGATE - POTENTIAL BOT / RUNAWAY PIPELINE",
    "HIGH_RATE": "REDUCE WAREHOUSE SIZE / APPLY RESOURCE MONITOR",
    "CRITICAL_ABUSE": "REVOKE ROLE / SUSPEND USER IMMEDIATELY",
}


def query_quality(
    requests: DataFrame, thresholds: Mapping[str, float] = QUERY_RATING_THRESHOLDS
) -> DataFrame:
    """Rate each query text by how often it failed or requested zero results."""
    query_stats = (
        requests.where(col("query_text") != MISSING_QUERY)
        .groupBy("query_text")
        .agg(
            count("*").alias("total_requests"),
            count_if((col("result_limit") == 0) | is_error()).alias(
                "zero_result_count"
            ),
            count_distinct("user_name").alias("unique_users"),
            percent("zero_result_count", "total_requests").alias("zero_result_pct"),
            avg(LATENCY).alias("avg_latency_ms"),
        )
    )
    return query_stats.withColumn(
        "quality_rating", label_by_threshold("zero_result_pct", thresholds, "GOOD")
    )


def frustration_signals(
    requests: DataFrame,
    moderate_repeats: int = 3,
    high_repeats: int = 5,
    high_window_sec: int = 300,
) -> DataFrame:
    """Assign a frustration level to each user's repeated queries by repeat count and duration."""
    repeat_count = col("repeat_count")
    duration = col("session_duration_sec")
    level_rules = [
        (
            "HIGH_FRUSTRATION",
            (repeat_count >= high_repeats) & (duration < high_window_sec),
        ),
        ("MODERATE_FRUSTRATION", repeat_count >= moderate_repeats),
    ]
    return (
        requests.groupBy("user_name", "query_text")
        .agg(
            count("*").alias("repeat_count"),
            F.min(EVENT_TIME).alias("first_attempt"),
            F.max(EVENT_TIME).alias("last_attempt"),
        )
        .where(repeat_count > 1)
        .withColumn(
            "session_duration_sec",
            unix_seconds("last_attempt") - unix_seconds("first_attempt"),
        )
        .withColumn("frustration_level", first_matching_label(level_rules, "NORMAL"))
    )


def search_quality(requests: DataFrame) -> DataFrame:
    """Aggregate result limits, latency, errors and query repetition rate per service and hour."""
    limit = col("result_limit")
    limit_sums = {
        "limit_total": limit.cast("double"),
        "with_limit": limit.isNotNull().cast("long"),
        "without_limit": (coalesce(limit, lit(0)) == 0).cast("long"),
    }
    requests_with_hour = requests.withColumn("hour_bucket", utc_hour())
    hourly_stats = (
        build_histograms(
            requests_with_hour,
            SERVICE_HOUR_KEYS,
            distinct=["query_text"],
            sums=limit_sums,
        )
        .groupBy(*SERVICE_HOUR_KEYS)
        .agg(
            request_count().alias("request_count"),
            try_divide(F.sum("limit_total"), F.sum("with_limit")).alias(
                "avg_result_limit"
            ),
            F.sum("without_limit").alias("no_limit_requests"),
            mean_latency().alias("avg_latency_ms"),
            latency_percentile(50).alias("p50_ms"),
            latency_percentile(95).alias("p95_ms"),
            error_count().alias("error_count"),
            count("query_text").alias("unique_queries"),
        )
    )
    repeat_count = col("request_count") - col("unique_queries")
    return hourly_stats.withColumns(
        {
            "repeated_queries": repeat_count,
            "query_repetition_pct": percent(repeat_count, "request_count"),
        }
    )


def count_requests_per_minute(requests: DataFrame) -> DataFrame:
    """Count requests per user, role, service and calendar minute."""
    by_minute = requests.groupBy(utc_minute().alias("minute_bucket"), *ABUSE_KEYS)
    return by_minute.agg(count("*").alias("requests_per_minute"))


def detect_rate_abuse(
    minute_counts: DataFrame, thresholds: Mapping[str, int] = ABUSE_RATE_THRESHOLDS
) -> DataFrame:
    """Select and classify the ``count_requests_per_minute`` rows that exceed an abuse threshold."""
    breaches = minute_counts.where(
        col("requests_per_minute") > min(thresholds.values())
    )
    return breaches.withColumn(
        "abuse_classification",
        label_by_threshold("requests_per_minute", thresholds, None),
    )


def abuse_detection(
    requests: DataFrame,
    thresholds: Mapping[str, int] = ABUSE_RATE_THRESHOLDS,
    sustained_over: int = 10_000,
) -> DataFrame:
    """Classify one hour's callers by peak rate, then by total volume, and recommend an action."""
    caller_stats = (
        count_requests_per_minute(requests)
        .groupBy(*ABUSE_KEYS)
        .agg(
            F.max("requests_per_minute").alias("peak_rpm"),
            avg("requests_per_minute").alias("avg_rpm"),
            count("*").alias("active_minutes"),
            F.sum("requests_per_minute").alias("total_requests_1h"),
        )
    )
    classification = coalesce(
        label_by_threshold("peak_rpm", thresholds, None),
        label_by_threshold(
            "total_requests_1h", {"SUSTAINED_HIGH_VOLUME": sustained_over}, "NORMAL"
        ),
    )
    action_map = create_map(
        *(lit(text) for entry in ABUSE_ACTIONS.items() for text in entry)
    )
    return caller_stats.withColumns(
        {
            "abuse_classification": classification,
            "recommended_action": action_map[classification],
        }
    )


def session_traces(requests: DataFrame) -> DataFrame:
    """Summarize each session's requests, services, queries, time range, errors and last status."""
    # Pack the timestamp and status into one decimal, since max over a struct would require a sort.
    offset = lit(Decimal(2**63 + 1))
    multiplier = lit(Decimal(10**20))
    encoded_status = coalesce(col("status_code") + offset, lit(0))
    latest_packed = F.max(unix_micros(EVENT_TIME) * multiplier + encoded_status)
    last_status = nullif(pmod(latest_packed, multiplier), lit(0)) - offset
    return (
        requests.where(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            count("*").alias("request_count"),
            count_distinct("request_id").alias("distinct_request_ids"),
            count_distinct("service_name").alias("services_used"),
            count_distinct("query_text").alias("distinct_queries"),
            F.min(EVENT_TIME).alias("first_request"),
            F.max(EVENT_TIME).alias("last_request"),
            count_if(is_error()).alias("error_count"),
            last_status.cast("long").alias("last_status"),
        )
    )


def with_fingerprints(df: DataFrame, text_column: str = "query_text") -> DataFrame:
    """Add the fingerprint of a text column and the number of rows with that fingerprint."""
    fingerprinted = df.withColumn("query_fingerprint", fingerprint(col(text_column)))
    return with_frequency(fingerprinted, "query_fingerprint", "fingerprint_frequency")
