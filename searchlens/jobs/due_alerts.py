"""Evaluate the standing alerts at every due check, including any backlog of missed checks.

The two spike alerts are handled by ``alert_cooldown_outbox``.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searchlens.jobs.alert_definitions import (
    DAILY_COST,
    MONITORING_STALE,
    SILENCE,
    STALE_INDEX,
    STANDING_ALERTS,
)
from searchlens.jobs.alerts import OUTBOX
from searchlens.jobs.index_log import read_logged_snapshots
from searchlens.jobs.notifications import ALERT_STATE
from searchlens.operators import alert_rules as rules
from searchlens.operators import cooldown, replay
from searchlens.operators.baselines import BASELINE_WEEKS
from searchlens.operators.check_runs import summarize_runs
from searchlens.operators.merges import union_all
from searchlens.operators.requests import USER
from searchlens.periods import DAY, HOUR, WEEK, Period, Ticks
from searchlens.settings import Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.tables import Store

_STATEFUL_ALERTS = (DAILY_COST, SILENCE)


def check_due_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    checked_through: datetime | None,
) -> None:
    """Write alerts that fire after ``checked_through`` to the outbox, once per alert and check.

    Each alert runs on its own schedule. The cost and silence alerts also persist their state.
    """
    feeds = Feeds(spark, data_dir, settings)
    store = Store.of(spark, settings)
    since = checked_through or settings.monitoring_start
    outbox = store.table(OUTBOX)
    schedules = {
        name: settings.ticks(STANDING_ALERTS[name].every) for name in _REPLAY_FUNCTIONS
    }
    due_ticks = {
        name: ticks.after(since)
        for name, ticks in schedules.items()
        if ticks.after(since).last
    }
    if not due_ticks:
        return
    firings = union_all(
        _REPLAY_FUNCTIONS[name](feeds, ticks)
        .where(rules.exceeds_threshold())
        .withColumns({"alert_name": lit(name), "fired_at": ticks.time_of(col("tick"))})
        for name, ticks in due_ticks.items()
    )
    outbox.insert_missing(firings, ["alert_name", "fired_at"], Period(start=since))
    states = [
        _derive_alert_state(outbox.read(), name, schedules[name])
        for name in _STATEFUL_ALERTS
        if name in due_ticks
    ]
    if states:
        store.table(ALERT_STATE).upsert(union_all(states), ["alert_name"])


def _derive_alert_state(outbox: DataFrame, alert_name: str, ticks: Ticks) -> DataFrame:
    """Rebuild an alert's state from the outbox.

    Stateful alerts are checked at most once per cooldown, so the outbox contains every signal.
    """
    fired_at = col("fired_at")
    tick = ticks.slot_of("fired_at")
    signals = outbox.where(
        (col("alert_name") == alert_name) & (ticks.time_of(tick) == fired_at)
    )
    firings = cooldown.apply_cooldown(
        signals.select("alert_name", tick.alias("tick")), ticks
    )
    return cooldown.get_alert_states(firings)


def _select_readings(
    df: DataFrame, observed: Column | str, threshold: Column | float
) -> DataFrame:
    observed = col(observed) if isinstance(observed, str) else observed
    return df.select(
        "tick",
        observed.cast("double").alias("observed"),
        lit(threshold).cast("double").alias("threshold"),
    )


def _replay_volume(feeds: Feeds, ticks: Ticks) -> DataFrame:
    checks = replay.replay_volume_checks(feeds.request_times(ticks.seen(HOUR)), ticks)
    return _select_readings(checks, "current_requests", rules.MAX_HOURLY_REQUESTS)


def _replay_seasonal_volume(feeds: Feeds, ticks: Ticks) -> DataFrame:
    """Replay the seasonal volume checks, reading only the matching hours of each baseline week."""
    current_period = ticks.seen(HOUR)
    aligned_period = Period(
        current_period.start, current_period.end + ticks.every
    ).widened_to(HOUR)
    lags = (weeks * WEEK for weeks in range(1, BASELINE_WEEKS + 1))
    baseline_periods = (
        Period(aligned_period.start - lag, aligned_period.end - lag) for lag in lags
    )
    checks = replay.replay_seasonal_volume_checks(
        feeds.request_times(current_period, *baseline_periods), ticks
    )
    return _select_readings(checks, "current_requests", col("spike_threshold"))


def _replay_user_abuse(feeds: Feeds, ticks: Ticks) -> DataFrame:
    requests = feeds.requests(ticks.seen(HOUR), fields=[USER])
    return _select_readings(
        replay.replay_user_volume_checks(requests, ticks), "users_over_limit", 0
    )


def _replay_index_staleness(feeds: Feeds, ticks: Ticks) -> DataFrame:
    period = Period(ticks.origin, feeds.settings.history.end)
    snapshots = read_logged_snapshots(Store.of(feeds.spark, feeds.settings), period)
    stale_indexes = replay.replay_stale_index_checks(snapshots, ticks)
    return _select_readings(stale_indexes.groupBy("tick").count(), "count", 0)


def _replay_monitoring_staleness(feeds: Feeds, ticks: Ticks) -> DataFrame:
    requests = feeds.newest_request_times(since=ticks.origin)
    signals = replay.detect_stale_monitoring(
        requests, feeds.read("rollup_archive"), ticks
    )
    return _select_readings(signals, "count", 0)


def _replay_check_failures(feeds: Feeds, ticks: Ticks) -> DataFrame:
    runs = summarize_runs(feeds.read("check_results"))
    return _select_readings(replay.detect_failed_runs(runs, ticks), "count", 0)


def _replay_daily_cost(feeds: Feeds, ticks: Ticks) -> DataFrame:
    signals = replay.detect_daily_cost_breaches(
        feeds.own_metering(ticks.seen(DAY)), ticks
    )
    return _select_readings(signals, "credits_today", rules.MAX_DAILY_CREDITS)


def _replay_silence(feeds: Feeds, ticks: Ticks) -> DataFrame:
    requests = feeds.request_times(ticks.seen(replay.SILENCE_WINDOW))
    return _select_readings(replay.detect_traffic_gaps(requests, ticks), lit(1), 0)


_REPLAY_FUNCTIONS: dict[str, Callable[[Feeds, Ticks], DataFrame]] = {
    "volume_spike": _replay_volume,
    "seasonal_volume": _replay_seasonal_volume,
    "user_abuse": _replay_user_abuse,
    STALE_INDEX: _replay_index_staleness,
    MONITORING_STALE: _replay_monitoring_staleness,
    "check_failures": _replay_check_failures,
    DAILY_COST: _replay_daily_cost,
    SILENCE: _replay_silence,
}
