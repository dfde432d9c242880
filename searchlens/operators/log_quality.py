"""Data quality and schema drift checks for the event log.

These checks test key presence only: a key with a null value counts as present.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
)

from searchlens.functions.documents import top_level_keys
from searchlens.functions.exact import percent
from searchlens.functions.labels import first_matching_label
from searchlens.functions.times import EVENT_TIME, utc_hour
from searchlens.operators.ranking import get_top_n
from searchlens.operators.requests import ATTRIBUTE_KEYS, VALUE_KEYS, is_request
from searchlens.periods import DAY, WEEK, Period
from searchlens.settings import LogFormat

# Keys required by the reports, mapped to their expected types.
EXPECTED_KEYS = {
    **{key: "STRING" for key in ATTRIBUTE_KEYS.values()},
    VALUE_KEYS["response_time_ms"]: "NUMBER",
    VALUE_KEYS["status_code"]: "NUMBER",
}


def check_key_presence(
    events: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Flag whether each event is a request and has the service, latency and status keys."""
    event_keys = events.select(
        EVENT_TIME,
        is_request(log_format).alias("is_request"),
        top_level_keys("attributes_json").alias("attribute_keys"),
        top_level_keys("value_json").alias("value_keys"),
    )

    def has_key(keys_column: str, key: str) -> Column:
        return array_contains(keys_column, log_format.key_prefix + key)

    return event_keys.select(
        EVENT_TIME,
        "is_request",
        has_key("attribute_keys", ATTRIBUTE_KEYS["service_name"]).alias("has_service"),
        has_key("value_keys", VALUE_KEYS["response_time_ms"]).alias("has_latency"),
        has_key("value_keys", VALUE_KEYS["status_code"]).alias("has_status"),
    )


def event_data_quality(
    events: DataFrame,
    log_format: LogFormat = LogFormat(),
    max_missing_service_pct: float = 5,
    max_missing_latency_pct: float = 10,
) -> DataFrame:
    """Compute hourly data quality from missing-key rates across all event types."""
    hourly_counts = (
        check_key_presence(events, log_format)
        .groupBy(utc_hour().alias("hour_bucket"))
        .agg(
            count("*").alias("total_events"),
            count_if("is_request").alias("search_events"),
            percent(count_if("is_request"), count("*")).alias("pct_valid_events"),
            count_if(~col("has_service")).alias("null_service_name"),
            count_if(~col("has_latency")).alias("null_latency"),
            count_if(~col("has_status")).alias("null_status_code"),
        )
    )
    total = col("total_events")
    status_rules = [
        ("FAIL", col("null_service_name") * 100 > total * max_missing_service_pct),
        ("WARNING", col("null_latency") * 100 > total * max_missing_latency_pct),
    ]
    return hourly_counts.withColumn(
        "data_quality_status", first_matching_label(status_rules, "PASS")
    )


def schema_drift(
    events: DataFrame, log_format: LogFormat = LogFormat(), sample_size: int = 100
) -> DataFrame:
    """Report how many of the latest requests contain each expected key in either JSON column."""
    json_columns = ("attributes_json", "value_json")
    requests = events.where(is_request(log_format)).select(EVENT_TIME, *json_columns)
    expected_fields = (
        struct(
            lit(log_format.key_prefix + key).alias("field_path"),
            lit(expected_type).alias("expected_type"),
        )
        for key, expected_type in EXPECTED_KEYS.items()
    )
    presence_pct = col("presence_pct")
    status_rules = [
        ("MISSING", presence_pct == 0),
        ("DEGRADED", presence_pct < 50),
        ("PARTIAL", presence_pct < 95),
    ]
    return (
        get_top_n(requests, sample_size, f"-{EVENT_TIME}", *json_columns)
        .select(concat(*map(top_level_keys, json_columns)).alias("keys"))
        .select("keys", inline(array(*expected_fields)))
        .groupBy("field_path", "expected_type")
        .agg(
            count_if(array_contains("keys", col("field_path"))).alias("present_count"),
            count("*").alias("total_sampled"),
        )
        .withColumn("presence_pct", percent("present_count", "total_sampled"))
        .withColumn("drift_status", first_matching_label(status_rules, "HEALTHY"))
    )


def new_event_fields(
    events: DataFrame,
    as_of: datetime,
    log_format: LogFormat = LogFormat(),
    baseline_duration: timedelta = WEEK,
) -> DataFrame:
    """Find request attribute keys seen in the last day but not in the preceding baseline period."""
    last_day = Period.last(as_of, DAY)
    baseline_period = Period.last(last_day.start, baseline_duration)
    return (
        events.where(is_request(log_format))
        .select(
            EVENT_TIME,
            explode(top_level_keys("attributes_json")).alias("new_field_name"),
        )
        .groupBy("new_field_name")
        .agg(
            bool_or(last_day.contains(EVENT_TIME)).alias("is_current"),
            bool_or(baseline_period.contains(EVENT_TIME)).alias("was_known"),
        )
        .where(col("is_current") & ~col("was_known"))
        .select(
            "new_field_name",
            lit("attributes_json").alias("source_column"),
            lit(as_of).alias("detected_at"),
        )
    )
