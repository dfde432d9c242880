"""Alert notification throttling and state tracking."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    inline,
    lag,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from searchlens.periods import MINUTE, Ticks

COOLDOWN = 15 * MINUTE
FIRING = "FIRING"
RESOLVED = "RESOLVED"


def apply_cooldown(
    signals: DataFrame,
    ticks: Ticks,
    key: str = "alert_name",
    cooldown: timedelta = COOLDOWN,
    sent: DataFrame | None = None,
) -> DataFrame:
    """Return the signals that fire, suppressing any within the cooldown of the previous firing.

    ``signals`` must have at most one row per ``key`` and ``tick``. The result keeps the key and
    detail columns and adds ``fire_count``, ``fired_at`` and ``resolved_at`` (the first later tick
    without a signal, if any). Firings in ``sent`` are preserved and returned with ``is_new`` false.
    A signal raised between them by late-arriving events fires unless a sent firing falls within
    the cooldown before or after it, and is numbered after all sent firings.

    Whether a signal fires depends on earlier firings, so signals must be processed in order.
    However, a gap of a full cooldown resets that dependency, so signals are sessionized into
    bursts that are processed independently. A burst has at most one row per tick.
    """
    detail_columns = [name for name in signals.columns if name not in (key, "tick")]
    if sent is None:
        signals = signals.withColumn("earlier_count", lit(None).cast("long"))
    else:
        sent = sent.select(
            key,
            ticks.slot_of("fired_at").alias("tick"),
            col("fire_count").alias("earlier_count"),
        )
        signals = signals.join(sent, [key, "tick"], "full")

    tick = col("tick")
    cooldown_ticks = math.ceil(cooldown / ticks.every)
    tick_window = Window.partitionBy(key).orderBy("tick")
    starts_burst = coalesce(
        tick - lag("tick").over(tick_window) >= cooldown_ticks, lit(True)
    )
    sessionized = signals.withColumns(
        {
            "starts_burst": starts_burst.cast("int"),
            "streak": tick - row_number().over(tick_window),
        }
    ).withColumns(
        {
            "burst": F.sum("starts_burst").over(tick_window),
            "quiet_tick": F.max("tick").over(Window.partitionBy(key, "streak")) + 1,
            "sent_nearby": count("earlier_count").over(
                tick_window.rangeBetween(1 - cooldown_ticks, cooldown_ticks - 1)
            ),
        }
    )
    is_new = col("earlier_count").isNull()

    def append_if_cooldown_elapsed(acc: Column, signal: Column) -> Column:
        cooldown_elapsed = (
            signal["tick"] - element_at(acc, -1)["tick"] >= cooldown_ticks
        )
        return when(cooldown_elapsed, array_append(acc, signal)).otherwise(acc)

    burst_signals = sort_array(
        collect_list(struct("tick", "quiet_tick", "earlier_count", *detail_columns))
    )
    firings = (
        sessionized.where(~is_new | (col("sent_nearby") == 0))
        .groupBy(key, "burst")
        .agg(burst_signals.alias("signals"))
        .select(
            key,
            inline(
                aggregate(
                    "signals", F.slice("signals", 1, 1), append_if_cooldown_elapsed
                )
            ),
        )
    )
    new_fire_count = count("earlier_count").over(Window.partitionBy(key))
    new_fire_count += count_if(is_new).over(tick_window)
    resolved_tick = col("quiet_tick")
    return firings.select(
        key,
        *detail_columns,
        coalesce("earlier_count", new_fire_count).alias("fire_count"),
        ticks.time_of(tick).alias("fired_at"),
        when(resolved_tick <= ticks.last, ticks.time_of(resolved_tick)).alias(
            "resolved_at"
        ),
        is_new.alias("is_new"),
    )


def get_alert_states(firings: DataFrame, key: str = "alert_name") -> DataFrame:
    """Return the state of each alert that has fired, as of the last tick."""
    is_resolved = F.max("resolved_at") > F.max("fired_at")
    return firings.groupBy(key).agg(
        F.max("fired_at").alias("last_fired"),
        F.max("resolved_at").alias("last_resolved"),
        when(is_resolved, RESOLVED).otherwise(FIRING).alias("current_state"),
        F.max("fire_count").alias("fire_count"),
    )
