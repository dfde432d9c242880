"""Streaming window aggregations with allowed lateness, and the alerts they trigger."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    least,
    lit,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from searchlens.functions.times import EVENT_TIME, floor_time, shift_timestamp
from searchlens.operators.alert_rules import MAX_ERROR_RATE_PCT, SLOW_THRESHOLD_MS
from searchlens.operators.cooldown import COOLDOWN, FIRING, RESOLVED
from searchlens.operators.replay import SPIKE_WINDOW
from searchlens.operators.requests import LATENCY, SERVICE, is_error
from searchlens.periods import MILLISECOND

_STATE_SCHEMA = "last_fired bigint, quiet_at bigint, fire_count bigint"
_STATE_CHANGE_SCHEMA = (
    "service_name string, at bigint, new_state string, rate double, fire_count bigint"
)


def aggregate_partial_windows(
    requests: DataFrame,
    high_watermark: datetime,
    allowed_lateness: timedelta,
    window_duration: timedelta = SPIKE_WINDOW,
) -> DataFrame:
    """Compute one batch's partial aggregates per service and window.

    ``high_watermark`` is the latest timestamp reached by earlier batches. A window closes
    ``allowed_lateness`` after its end. A request that arrives after that is counted in the
    ``late_count`` of its arrival window. If its file was processed out of order and that window has
    also closed, it is counted as late in the window containing ``high_watermark``. Event time is
    capped at arrival time, so future-dated requests cannot close windows early.
    """

    def get_window_close_time(timestamp: Column) -> Column:
        return shift_timestamp(
            floor_time(timestamp, window_duration), window_duration + allowed_lateness
        )

    arrival_time = col("arrived_at")
    latency = col(LATENCY)
    event_time = least(EVENT_TIME, arrival_time)
    arrived_on_time = arrival_time < get_window_close_time(event_time)
    effective_time = when(arrived_on_time, event_time).otherwise(arrival_time)
    is_window_closed = get_window_close_time(effective_time) <= high_watermark
    counted_at = when(is_window_closed, lit(high_watermark)).otherwise(effective_time)
    on_time = col("on_time")
    window_end = shift_timestamp(
        floor_time("counted_at", window_duration), window_duration
    )
    return (
        requests.withColumns(
            {"on_time": arrived_on_time & ~is_window_closed, "counted_at": counted_at}
        )
        .groupBy(window_end.alias("window_end"), SERVICE)
        .agg(
            count_if(on_time).alias("request_count"),
            count(when(on_time, latency)).alias("timed_count"),
            F.sum(when(on_time, latency.cast("double"))).alias("latency_total"),
            count_if(on_time & (latency > SLOW_THRESHOLD_MS)).alias("slow_count"),
            count_if(on_time & is_error()).alias("error_count"),
            count_if(~on_time).alias("late_count"),
            count_if(is_window_closed).alias("overtaken_count"),
            F.max("counted_at").alias("newest"),
        )
    )


def merge_partial_windows(partial_windows: DataFrame) -> DataFrame:
    """Merge the ``aggregate_partial_windows`` output of all batches by service and window."""
    return partial_windows.groupBy("window_end", SERVICE).agg(
        F.sum("request_count").alias("request_count"),
        try_divide(F.sum("latency_total"), F.sum("timed_count")).alias(
            "avg_latency_ms"
        ),
        *(
            F.sum(name).alias(name)
            for name in ("slow_count", "error_count", "late_count")
        ),
    )


def build_notifications(
    windows: DataFrame,
    window_duration: timedelta = SPIKE_WINDOW,
    cooldown: timedelta = COOLDOWN,
    max_error_pct: float = MAX_ERROR_RATE_PCT,
) -> DataFrame:
    """Emit error alert state transitions per service from a stream of closed windows.

    An alert fires when a window's error rate exceeds ``max_error_pct``, unless it last fired less
    than ``cooldown`` ago. The next window at or below the threshold resolves it. An idle service
    produces no such row, so an event-time timeout resolves its alert as other services' windows
    advance the watermark.
    """
    window_ms = window_duration // MILLISECOND
    cooldown_ms = cooldown // MILLISECOND
    columns = StructType.fromDDL(_STATE_CHANGE_SCHEMA).fieldNames()

    # Nested so that it is pickled by value and executors do not need this package installed.
    def update_alert_state(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        last_fired, resolve_at, fire_count = state.getOption or (None, None, 0)
        error_rates = (
            row for batch in batches for row in zip(batch["at"], batch["rate"])
        )
        transitions = []
        for window_end, rate in sorted(
            row for row in error_rates if row[1] > max_error_pct
        ):
            if resolve_at is not None and resolve_at < window_end:
                transitions.append((*key, resolve_at, RESOLVED, None, fire_count))
                resolve_at = None
            if last_fired is None or window_end - last_fired >= cooldown_ms:
                last_fired = window_end
                fire_count = fire_count + 1
                transitions.append((*key, window_end, FIRING, rate, fire_count))
            if resolve_at is not None or last_fired == window_end:
                resolve_at = window_end + window_ms
        if resolve_at is not None and resolve_at <= state.getCurrentWatermarkMs():
            transitions.append((*key, resolve_at, RESOLVED, None, fire_count))
            resolve_at = None
        state.update((last_fired, resolve_at, fire_count))
        if resolve_at is not None:
            state.setTimeoutTimestamp(resolve_at - 1)
        if transitions:
            yield pd.DataFrame(transitions, columns=columns)

    return (
        windows.withWatermark("window_end", "0 seconds")
        .select(
            SERVICE,
            "window_end",
            unix_millis("window_end").alias("at"),
            try_divide(col("error_count") * 100, "request_count").alias("rate"),
        )
        .groupBy(SERVICE)
        .applyInPandasWithState(
            update_alert_state,
            _STATE_CHANGE_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        .select(
            SERVICE,
            timestamp_millis("at").alias("changed_at"),
            "new_state",
            col("rate").alias("error_rate_pct"),
            "fire_count",
        )
    )
