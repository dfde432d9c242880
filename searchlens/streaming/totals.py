"""Incrementally maintained counts and sums over the full history.

Each batch writes only its own partial aggregates, however late its events are. The partial
aggregates are merged on read.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from searchlens.functions.times import floor_time, utc_date, utc_hour
from searchlens.operators.requests import CALLER, OUTCOME, with_defaults
from searchlens.operators.rollups import combine_totals, compute_partial_totals
from searchlens.periods import MINUTE
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.batch_tables import BatchSpec, BatchTable
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import TOTALS_SCHEMA
from searchlens.sources.tables import Store
from searchlens.streaming.batches import for_each_batch
from searchlens.streaming.ingest import get_request_stream

__all__ = [
    "stream_alert_check",
    "stream_hourly_service_rollup",
    "stream_daily_user_rollup",
]


def build_totals_spec(
    name: str, unit: Literal["day", "month"], **keys: str
) -> BatchSpec:
    """Build a spec for ``compute_partial_totals`` output from typed keys, time column first."""
    key_schema = ", ".join(f"{key} {dtype}" for key, dtype in keys.items())
    merge = partial(combine_totals, keys=list(keys))
    return BatchSpec(
        name, f"{key_schema}, {TOTALS_SCHEMA}", next(iter(keys)), unit, (*keys,), merge
    )


ARRIVAL_TOTALS = build_totals_spec("arrival_totals", "month", arrival_start="timestamp")
HOURLY_SERVICE_TOTALS = build_totals_spec(
    "hourly_service_totals", "month", hour_bucket="timestamp", service_name="string"
)
DAILY_USER_TOTALS = build_totals_spec(
    "daily_user_totals",
    "day",
    day_bucket="date",
    service_name="string",
    user_name="string",
)


def stream_alert_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count slow and failed requests per five-minute arrival window, so alerts avoid a log scan."""
    keys = {"arrival_start": floor_time("arrived_at", 5 * MINUTE)}
    return update_totals(Feeds(spark, data_dir, settings), ARRIVAL_TOTALS, keys).select(
        *keys,
        col("request_count").alias("new_event_count"),
        col("slow_count").alias("high_latency_count"),
        "error_count",
        "error_rate_pct",
    )


def stream_hourly_service_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return request count, mean latency and error count per hour and service."""
    keys = {"hour_bucket": utc_hour(), "service_name": col("service_name")}
    totals = update_totals(
        Feeds(spark, data_dir, settings), HOURLY_SERVICE_TOTALS, keys
    )
    return totals.select(*keys, "request_count", "avg_latency_ms", "error_count")


def stream_daily_user_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return request count, mean and max latency, and error count per day, service and user."""
    keys = {
        "day_bucket": utc_date(),
        "service_name": col("service_name"),
        "user_name": col("user_name"),
    }
    totals = update_totals(Feeds(spark, data_dir, settings), DAILY_USER_TOTALS, keys)
    return totals.select(
        *keys, "request_count", "avg_latency_ms", "max_latency_ms", "error_count"
    )


def update_totals(
    feeds: Feeds, spec: BatchSpec, keys: Mapping[str, Column], stand_ins: bool = False
) -> DataFrame:
    """Aggregate new requests into a totals table and return the updated totals."""
    store = Store.of(feeds.spark, feeds.settings)
    table = BatchTable(store, spec)
    fields = [name for name in CALLER if name in keys]
    requests = get_request_stream(spec.name, feeds, store, *fields, *OUTCOME)
    # Column pruning is not pushed down from foreachBatch, so drop unused columns on the stream.
    requests = requests.select(
        *(key.alias(name) for name, key in keys.items()), *OUTCOME
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            compute_partial_totals(
                with_defaults(batch_df) if stand_ins else batch_df, list(keys)
            ),
            batch_id,
        )

    for_each_batch(requests, spec.name, store, feeds.settings, process_batch)
    return table.read()
