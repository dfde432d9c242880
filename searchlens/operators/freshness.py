"""Search index state per service, derived from polled snapshots.

When snapshots of a service share a timestamp, the maximum state value breaks the tie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    unix_seconds,
)

from searchlens.functions.labels import first_matching_label
from searchlens.functions.times import EVENT_TIME, shift_timestamp, utc_hour
from searchlens.operators.requests import OUTCOME
from searchlens.operators.skew import salted_join
from searchlens.operators.tallies import (
    error_count,
    latency_percentile,
    mean_latency,
    request_count,
    build_histograms,
)
from searchlens.periods import HOUR, MICROSECOND, Period

POLLED_AT = "check_timestamp"
STATE = "indexing_state"
STALE = "STALE"
POLLS_PER_SLICE = 32


def is_stale() -> Column:
    """Return whether the index is in a non-null state other than ACTIVE."""
    return col(STATE) != "ACTIVE"


def freshness_status(
    snapshots: DataFrame, null_state_status: str = "FRESH"
) -> DataFrame:
    """Return the latest snapshot and freshness status for each service.

    A snapshot with a null state is labeled ``null_state_status``.
    """
    latest = F.max(struct(POLLED_AT, STATE, "target_lag"))
    status_rules = [(STALE, is_stale()), (null_state_status, col(STATE).isNull())]
    return (
        snapshots.groupBy("service_name")
        .agg(*(latest[name].alias(name) for name in (POLLED_AT, "target_lag", STATE)))
        .withColumn("freshness_status", first_matching_label(status_rules, "FRESH"))
    )


def with_index_state(
    requests: DataFrame, snapshots: DataFrame, period: Period
) -> DataFrame:
    """As-of join each request in ``period`` to its service's last observed index state.

    Sorting requests and snapshots together would put a high-traffic service in a single task.
    To avoid that skew, snapshots are collapsed into state intervals and joined on service and time
    slice. Slices shrink as polling frequency increases, so each request is compared with only a
    few intervals.
    """
    slice_seconds = _get_slice_seconds(snapshots, period)

    def get_slice_index(timestamp: Column | str) -> Column:
        return floor(unix_seconds(timestamp) / col("slice_length"))

    start = greatest("valid_from", lit(period.start))
    end = least("valid_to", lit(period.end))
    slices = sequence(
        get_slice_index(start), get_slice_index(shift_timestamp(end, -MICROSECOND))
    )
    intervals = (
        _build_state_intervals(snapshots)
        .where(col(STATE).isNotNull() & (start < end))
        .withColumns({"until": end, "slice_length": slice_seconds})
        .select(
            "service_name", STATE, "valid_from", "until", explode(slices).alias("slice")
        )
    )
    in_interval = (col(EVENT_TIME) >= col("valid_from")) & (
        col(EVENT_TIME) < col("until")
    )
    sliced_requests = requests.withColumn("slice_length", slice_seconds)
    sliced_requests = sliced_requests.select(
        *requests.columns, get_slice_index(EVENT_TIME).alias("slice")
    )
    joined = salted_join(
        sliced_requests, intervals, ["service_name", "slice"], "left", in_interval
    )
    return joined.select(*requests.columns, STATE)


def latency_by_index_state(
    requests: DataFrame, snapshots: DataFrame, period: Period
) -> DataFrame:
    """Aggregate latency and errors by service and index state at request time."""
    group_keys = ("service_name", STATE)
    outcomes = requests.select(EVENT_TIME, "service_name", *OUTCOME)
    return (
        build_histograms(with_index_state(outcomes, snapshots, period), group_keys)
        .groupBy(*group_keys)
        .agg(
            request_count().alias("request_count"),
            mean_latency().alias("avg_latency_ms"),
            latency_percentile(95).alias("p95_latency_ms"),
            error_count().alias("error_count"),
        )
    )


def _get_slice_seconds(snapshots: DataFrame, period: Period) -> Column:
    """Build a scalar subquery for the seconds ``POLLS_PER_SLICE`` polls span, capped at an hour."""
    period_seconds = (period.end - period.start).total_seconds()
    polls_per_service = (count("*") + 1) / (approx_count_distinct("service_name") + 1)
    slice_seconds = least(
        ceil(POLLS_PER_SLICE * period_seconds / polls_per_service), lit(HOUR.seconds)
    )
    return snapshots.where(period.contains(POLLED_AT)).agg(slice_seconds).scalar()


def _build_state_intervals(snapshots: DataFrame) -> DataFrame:
    """Build contiguous state intervals per service; the last one has a null ``valid_to``.

    State changes are detected within each hour, then each hour's final state is forward-filled to
    the next poll. This limits each window partition to one hour of polls or one row per hour.
    """
    polls = (
        snapshots.groupBy("service_name", POLLED_AT)
        .agg(F.max(STATE).alias(STATE))
        .withColumn("hour_end", shift_timestamp(utc_hour(POLLED_AT), HOUR))
    )
    hour_window = Window.partitionBy("service_name", "hour_end").orderBy(POLLED_AT)
    previous_state = lag(struct(STATE)).over(hour_window)
    intra_hour_intervals = (
        polls.withColumn("is_change", ~previous_state.eqNullSafe(struct(STATE)))
        .where("is_change")
        .select(
            "service_name",
            STATE,
            col(POLLED_AT).alias("valid_from"),
            coalesce(lead(POLLED_AT).over(hour_window), "hour_end").alias("valid_to"),
        )
    )
    service_window = Window.partitionBy("service_name").orderBy("hour_end")
    forward_filled_intervals = (
        polls.groupBy("service_name", "hour_end")
        .agg(
            F.min(POLLED_AT).alias("first_poll"), max_by(STATE, POLLED_AT).alias(STATE)
        )
        .select(
            "service_name",
            STATE,
            col("hour_end").alias("valid_from"),
            lead("first_poll").over(service_window).alias("valid_to"),
        )
    )
    return intra_hour_intervals.unionByName(forward_filled_intervals)
