"""Failed request reporting and error classification."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct

from searchlens.functions.labels import first_matching_label
from searchlens.functions.times import EVENT_TIME, utc_hour
from searchlens.operators.requests import CALLER, MISSING_NUMBER, is_error


def failed_requests(requests: DataFrame) -> DataFrame:
    """Return all requests with a non-200 status code."""
    return requests.where(is_error()).select(
        EVENT_TIME, *CALLER, "query_text", "status_code"
    )


def error_breakdown(requests: DataFrame) -> DataFrame:
    """Count non-200 responses per service and status code."""
    failures = requests.where(is_error()).groupBy("service_name", "status_code")
    return failures.agg(count("*").alias("occurrences"))


def categorize_error(status: Column) -> Column:
    """Map an HTTP status code to an error category."""
    return first_matching_label(
        [
            ("RATE_LIMITED", status == 429),
            ("AUTH_ERROR", status.isin(401, 403)),
            ("CLIENT_ERROR", status.between(400, 499)),
            ("SERVER_ERROR", status.between(500, 599)),
        ],
        "UNKNOWN",
    )


def classify_errors(requests: DataFrame) -> DataFrame:
    """Count errors, affected users and distinct queries per status code, service and hour."""
    status = col("status_code")
    return (
        requests.where(is_error() & (status != MISSING_NUMBER))
        .groupBy(
            status,
            categorize_error(status).alias("error_category"),
            "service_name",
            utc_hour().alias("hour_bucket"),
        )
        .agg(
            count("*").alias("occurrences"),
            count_distinct("user_name").alias("affected_users"),
            count_distinct("query_text").alias("distinct_queries"),
        )
    )
