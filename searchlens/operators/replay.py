"""Backtest alert conditions at every scheduled tick, over the full history in a single job.

Each replay first pre-aggregates its input to one row per slot (the interval between two ticks), or
per slot and user or service. Window functions and explodes run only on those rows, so the row count
per key is bounded by the time range. A tick's lookback window is half-open: ``[start, tick)``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from searchlens.functions.labels import null_as_false
from searchlens.functions.spread import CountMoments
from searchlens.functions.times import (
    EVENT_TIME,
    day_start,
    shift_timestamp,
    utc_date,
    utc_hour,
)
from searchlens.operators import alert_rules as rules
from searchlens.operators.baselines import BASELINE_WEEKS, SPIKE_DEVIATIONS
from searchlens.operators.freshness import POLLED_AT, STATE, is_stale
from searchlens.operators.health import (
    CRITICAL,
    EVENT_AGE_THRESHOLDS,
    ROLLUP_AGE_THRESHOLDS,
)
from searchlens.operators.requests import LATENCY, is_error
from searchlens.operators.skew import semi_join_null_safe
from searchlens.operators.tallies import latency_percentile, request_count
from searchlens.periods import DAY, HOUR, MICROSECOND, MINUTE, WEEK, Ticks

LATENCY_SPIKE = "latency_spike"
ERROR_SPIKE = "error_spike"
GUARDED_ERROR_SPIKE = "guarded_error_spike"

SPIKE_WINDOW = 5 * MINUTE
GUARDED_WINDOW = 10 * MINUTE
P95_WINDOW = 15 * MINUTE
SILENCE_WINDOW = 30 * MINUTE


def with_tick_times(df: DataFrame, ticks: Ticks) -> DataFrame:
    """Replace the ``tick`` number with its timestamp, ``evaluated_at``."""
    timestamped = df.withColumn("tick", ticks.time_of(col("tick")))
    return timestamped.withColumnRenamed("tick", "evaluated_at")


def detect_spikes(
    requests: DataFrame,
    ticks: Ticks,
    max_slow: int = rules.MAX_SLOW_REQUESTS,
    max_error_pct: float = rules.MAX_ERROR_RATE_PCT,
    volume_threshold: int = rules.MIN_REQUESTS_FOR_RATE,
) -> DataFrame:
    """Return the ticks at which the slow-request alert or either error-rate alert fires.

    Expects requests without defaults filled in: a null status counts as an error for
    ``error_spike`` but not for ``guarded_error_spike``. The guarded alert also has a longer
    lookback and requires more than ``volume_threshold`` requests.
    """
    slots = requests.groupBy(ticks.slot_of(EVENT_TIME).alias("slot")).agg(
        F.count("*").alias("requests"),
        count_if(col(LATENCY) > rules.SLOW_THRESHOLD_MS).alias("slow"),
        count_if(is_error()).alias("errors"),
        count_if(col("status_code").isNull()).alias("unknown"),
    )
    is_recent = col("tick") - col("slot") <= ticks.slots_in(SPIKE_WINDOW)

    def sum_recent(count_col: str) -> Column:
        return F.sum(when(is_recent, col(count_col)))

    def build_check(
        name: str, observed: Column, threshold: float, volume: Column
    ) -> Column:
        return struct(
            lit(name).alias("alert_name"),
            observed.cast("double").alias("observed"),
            lit(threshold).cast("double").alias("threshold"),
            volume.alias("request_count"),
        )

    volume = sum_recent("requests")
    guarded_volume = F.sum("requests")
    error_rate = (sum_recent("errors") + sum_recent("unknown")) * 100 / volume
    guarded_rate = when(
        guarded_volume > volume_threshold, F.sum("errors") * 100 / guarded_volume
    )
    checks = array(
        build_check(LATENCY_SPIKE, sum_recent("slow"), max_slow, volume),
        build_check(ERROR_SPIKE, error_rate, max_error_pct, volume),
        build_check(GUARDED_ERROR_SPIKE, guarded_rate, max_error_pct, guarded_volume),
    )
    return (
        _explode_to_ticks(slots, ticks, GUARDED_WINDOW)
        .groupBy("tick")
        .agg(checks.alias("readings"))
        .select("tick", inline("readings"))
        .where(rules.exceeds_threshold())
        .select("alert_name", "tick", "observed", "request_count")
    )


def detect_service_error_spikes(
    totals: DataFrame, ticks: Ticks, max_error_pct: float = rules.MAX_ERROR_RATE_PCT
) -> DataFrame:
    """Return error-rate breaches by tick and service, given totals per ``slot_start``."""
    slots = totals.withColumn("slot", ticks.slot_of("slot_start"))
    return (
        _explode_to_ticks(slots, ticks, SPIKE_WINDOW)
        .groupBy("service_name", "tick")
        .agg((F.sum("error_count") * 100 / F.sum("request_count")).alias("observed"))
        .where(col("service_name").isNotNull() & (col("observed") > max_error_pct))
    )


def detect_fleet_spikes(
    totals: DataFrame,
    ticks: Ticks,
    max_slow: int = rules.MAX_SLOW_REQUESTS,
    max_error_pct: float = rules.MAX_ERROR_RATE_PCT,
) -> DataFrame:
    """Return the ticks at which a notifying spike alert fires, given totals per ``slot_start``."""
    slots = totals.withColumn("slot", ticks.slot_of("slot_start"))
    threshold = when(col("alert_name") == LATENCY_SPIKE, max_slow).otherwise(
        max_error_pct
    )
    return (
        _explode_to_ticks(slots, ticks, SPIKE_WINDOW)
        .groupBy("tick")
        .agg(
            F.sum("slow_count").cast("double").alias(LATENCY_SPIKE),
            (F.sum("error_count") * 100 / F.sum("request_count")).alias(ERROR_SPIKE),
        )
        .unpivot("tick", [LATENCY_SPIKE, ERROR_SPIKE], "alert_name", "observed")
        .where(col("observed") > threshold)
    )


def get_p95_check_ticks(histograms: DataFrame, ticks: Ticks) -> DataFrame:
    """Return each ``tick`` with histogram rows in its window. Size is bounded by the time range."""
    slots = histograms.select(ticks.slot_of("slot_start").alias("slot")).distinct()
    return _explode_to_ticks(slots, ticks, P95_WINDOW).select("tick").distinct()


def detect_p95_breaches(
    histograms: DataFrame,
    ticks: Ticks,
    check_ticks: DataFrame,
    limit_ms: float = rules.MAX_P95_MS,
) -> DataFrame:
    """Return p95 breaches by service at ``check_ticks``, given histograms per ``slot_start``."""
    slots = histograms.withColumn("slot", ticks.slot_of("slot_start"))
    return (
        semi_join_null_safe(
            _explode_to_ticks(slots, ticks, P95_WINDOW), check_ticks, ["tick"]
        )
        .groupBy("tick", "service_name")
        .agg(
            latency_percentile(95).alias("p95_latency_ms"),
            request_count().alias("request_count"),
        )
        .where(col("p95_latency_ms") > limit_ms)
    )


def replay_volume_checks(
    requests: DataFrame,
    ticks: Ticks,
    cap: int = rules.MAX_HOURLY_REQUESTS,
    ratio: float = rules.MAX_VOLUME_RATIO,
    baseline_hours: int = rules.RATIO_BASELINE_HOURS,
) -> DataFrame:
    """Compare each tick's trailing-hour request count with a fixed cap and a past-week baseline.

    The baseline spans six days but is divided by ``baseline_hours``. With the default of 24 the
    alert fires only above 18 times the hourly average; pass 144 to fire above ``ratio`` times.
    """

    # The unpartitioned window processes only one row per tick.
    def count_requests_between(start_ago: timedelta, end_ago: timedelta) -> Column:
        frame_start = -ticks.slots_in(start_ago)
        frame_end = -ticks.slots_in(end_ago) - 1
        frame = Window.orderBy("tick").rangeBetween(frame_start, frame_end)
        return coalesce(F.sum("requests").over(frame), lit(0))

    current = col("current_requests")
    threshold = col("ratio_threshold")
    return (
        _build_tick_timeline(requests, ticks, F.count("*").alias("requests"))
        .select(
            "tick",
            count_requests_between(HOUR, timedelta(0)).alias("current_requests"),
            count_requests_between(WEEK, DAY).alias("baseline_requests"),
        )
        .where(col("tick").between(1, ticks.last))
        .withColumn(
            "ratio_threshold", col("baseline_requests") * ratio / baseline_hours
        )
        .withColumns({"ratio_fired": current > threshold, "cap_fired": current > cap})
    )


def replay_seasonal_volume_checks(
    requests: DataFrame, ticks: Ticks, deviations: int = SPIKE_DEVIATIONS
) -> DataFrame:
    """Compare each tick's trailing-hour request count with the same clock hour in prior weeks."""
    hour_slots = ticks.slots_in(HOUR)
    week_slots = ticks.slots_in(WEEK)
    slots = requests.groupBy(ticks.slot_of(EVENT_TIME).alias("slot")).agg(
        F.count("*").alias("requests")
    )
    # Each slot contributes to the current count for the next hour's ticks, and to the baseline
    # for ticks in the same clock hour of the following weeks.
    slot = col("slot")
    weeks_ago = col("weeks_ago")
    hour_start = ticks.next_tick(utc_hour(ticks.time_of(slot)))
    first_tick = when(weeks_ago == 0, slot + 1).otherwise(
        hour_start + weeks_ago * week_slots
    )
    hourly = (
        slots.withColumn("weeks_ago", explode(sequence(lit(0), lit(BASELINE_WEEKS))))
        .withColumn("tick", explode(sequence(first_tick, first_tick + hour_slots - 1)))
        .where(col("tick").between(1, ticks.last))
        .where(col("tick") - slot <= BASELINE_WEEKS * week_slots)
        .groupBy("tick", "weeks_ago")
        .agg(F.sum("requests").alias("requests"))
    )
    current = coalesce(F.sum(when(weeks_ago == 0, col("requests"))), lit(0))
    baseline = CountMoments.of(when(weeks_ago > 0, col("requests")))
    return (
        hourly.unionByName(
            ticks.numbers(requests.sparkSession), allowMissingColumns=True
        )
        .groupBy("tick")
        .agg(
            current.alias("current_requests"),
            baseline.size.alias("baseline_hours"),
            baseline.upper_limit(deviations).alias("spike_threshold"),
        )
        .withColumn(
            "fired", null_as_false(col("current_requests") > col("spike_threshold"))
        )
    )


def replay_user_volume_checks(
    requests: DataFrame, ticks: Ticks, limit: int = rules.MAX_HOURLY_REQUESTS
) -> DataFrame:
    """Return the trailing hour's top user and over-limit user count for each tick with traffic.

    A user's count changes only when a slot enters or leaves the window, so each user is reduced to
    a few tick ranges with a constant count. Only the top user of each distinct range is exploded
    to individual ticks.
    """
    slots = requests.groupBy("user_name", ticks.slot_of(EVENT_TIME).alias("slot")).agg(
        F.count("*").alias("requests")
    )

    def build_delta(offset: int, sign: int) -> Column:
        return struct(
            (col("slot") + offset).alias("since"),
            (col("requests") * sign).alias("change"),
        )

    deltas = array(build_delta(1, 1), build_delta(ticks.slots_in(HOUR) + 1, -1))
    user_window = Window.partitionBy("user_name").orderBy("since")
    # Repartition by user before exploding each slot into two deltas, to shuffle fewer rows.
    tick_ranges = (
        slots.repartition("user_name")
        .select("user_name", inline(deltas))
        .select(
            "user_name",
            greatest("since", lit(1)).alias("first"),
            least(lead("since").over(user_window) - 1, lit(ticks.last)).alias("last"),
            F.sum("change").over(user_window).alias("requests"),
        )
        .where((col("requests") > 0) & (col("first") <= col("last")))
    )
    # The minimum sort key is the user with the most requests; ties break by name, nulls last.
    user = col("user_name")
    sort_key = struct(
        (-col("requests")).alias("fewer"), user.isNull().alias("unnamed"), user
    )
    top_users = tick_ranges.groupBy("first", "last").agg(
        F.min(sort_key).alias("leader"),
        count_if(col("requests") > limit).alias("over_limit"),
    )
    return (
        top_users.withColumn("tick", explode(sequence("first", "last")))
        .groupBy("tick")
        .agg(
            F.min("leader").alias("leader"),
            F.sum("over_limit").alias("users_over_limit"),
        )
        .select(
            "tick",
            col("leader.user_name").alias("top_user"),
            (-col("leader.fewer")).alias("top_requests"),
            "users_over_limit",
            (col("users_over_limit") > 0).alias("fired"),
        )
    )


def replay_stale_index_checks(snapshots: DataFrame, ticks: Ticks) -> DataFrame:
    """Return each tick and service whose latest snapshot as of that tick, of any age, was stale."""
    first_tick = greatest(ticks.next_tick(POLLED_AT), lit(1))
    latest = snapshots.groupBy("service_name", first_tick.alias("first")).agg(
        F.max(struct(POLLED_AT, STATE)).alias("snapshot")
    )
    replaced_at = lead("first").over(
        Window.partitionBy("service_name").orderBy("first")
    )
    return (
        latest.select(
            "*", "snapshot.*", least(replaced_at - 1, lit(ticks.last)).alias("last")
        )
        .where(is_stale() & (col("first") <= col("last")))
        .select(
            explode(sequence("first", "last")).alias("tick"),
            "service_name",
            STATE,
            POLLED_AT,
        )
    )


def detect_daily_cost_breaches(
    metering: DataFrame, ticks: Ticks, limit: float = rules.MAX_DAILY_CREDITS
) -> DataFrame:
    """Return the ticks at which credit usage since midnight exceeds the limit."""
    day_end = shift_timestamp(day_start(utc_date("start_time")), DAY - MICROSECOND)
    tick_ranges = metering.groupBy(
        greatest(ticks.slot_of("start_time") + 1, lit(1)).alias("first"),
        least(ticks.slot_of(day_end), lit(ticks.last)).alias("last"),
    ).agg(F.sum("credits_used").alias("credits"))
    return (
        tick_ranges.where(col("first") <= col("last"))
        .withColumn("tick", explode(sequence("first", "last")))
        .groupBy("tick")
        .agg(F.sum("credits").alias("credits"))
        .where(col("credits") > limit)
        .select("tick", col("credits").cast("double").alias("credits_today"))
    )


def detect_traffic_gaps(
    requests: DataFrame, ticks: Ticks, lookback: timedelta = SILENCE_WINDOW
) -> DataFrame:
    """Return the ticks with no requests in the lookback window, and the last request's time."""
    # The unpartitioned window processes only one row per tick.
    preceding_ticks = Window.orderBy("tick").rowsBetween(Window.unboundedPreceding, -1)
    last_request = col("last_request")
    window_start = shift_timestamp(ticks.time_of(col("tick")), -lookback)
    return (
        _build_tick_timeline(requests, ticks, F.max(EVENT_TIME).alias("newest"))
        .select("tick", F.max("newest").over(preceding_ticks).alias("last_request"))
        .where(col("tick").between(1, ticks.last))
        .where(last_request.isNull() | (last_request < window_start))
    )


def detect_failed_runs(runs: DataFrame, ticks: Ticks) -> DataFrame:
    """Count self-check runs with failures, grouped by the first tick after each run completed."""
    failed_runs = runs.where(col("failed_tests") > 0)
    counts = failed_runs.groupBy(ticks.next_tick("completed_at").alias("tick")).count()
    return counts.where(col("tick").between(1, ticks.last))


def detect_stale_monitoring(
    requests: DataFrame, archive: DataFrame, ticks: Ticks
) -> DataFrame:
    """Return the ticks with critically stale requests or rollups, and the stale source count.

    A daily rollup counts as available from the end of its day, or from the last tick if earlier.
    """
    day = day_start("metric_date")
    available_from = least(ticks.next_tick(shift_timestamp(day, DAY)), lit(ticks.last))
    arrivals = (
        requests.select(
            ticks.next_tick(EVENT_TIME).alias("tick"), utc_hour().alias("hour")
        )
        .unionByName(
            archive.select(available_from.alias("tick"), day.alias("day")), True
        )
        .unionByName(ticks.numbers(requests.sparkSession), True)
        .groupBy(greatest("tick", lit(1)).alias("tick"))
        .agg(F.max("hour").alias("hour"), F.max("day").alias("day"))
    )

    # The unpartitioned window processes only one row per tick.
    def is_critical(time_col: str, max_hours: int) -> Column:
        deadline = shift_timestamp(
            F.max(time_col).over(Window.orderBy("tick")), max_hours * HOUR
        )
        return null_as_false(utc_hour(ticks.time_of(col("tick"))) > deadline).cast(
            "int"
        )

    count = is_critical("hour", EVENT_AGE_THRESHOLDS[CRITICAL]) + is_critical(
        "day", ROLLUP_AGE_THRESHOLDS[CRITICAL]
    )
    counts = arrivals.select("tick", count.alias("count"))
    return counts.where((col("tick") <= ticks.last) & (col("count") > 0))


def _explode_to_ticks(slots: DataFrame, ticks: Ticks, lookback: timedelta) -> DataFrame:
    """Explode each row into one row per ``tick`` whose lookback window contains its ``slot``."""
    slot = col("slot")
    tick = explode(sequence(slot + 1, slot + ticks.slots_in(lookback)))
    return slots.withColumn("tick", tick).where(col("tick").between(1, ticks.last))


def _build_tick_timeline(
    requests: DataFrame, ticks: Ticks, agg_expr: Column
) -> DataFrame:
    """Return one row per tick, aggregating the slot that starts at it (null for an empty slot)."""
    slots = requests.groupBy(ticks.slot_of(EVENT_TIME).alias("tick")).agg(agg_expr)
    return slots.join(ticks.numbers(requests.sparkSession), "tick", "full")
