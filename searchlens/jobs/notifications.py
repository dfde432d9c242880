"""Evaluate alerts over a time range, apply cooldowns, and persist alert state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from searchlens.jobs.alert_definitions import DAILY_COST, SILENCE, STANDING_ALERTS
from searchlens.operators import cooldown, replay
from searchlens.periods import DAY, Ticks
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import ALERT_STATE_SCHEMA
from searchlens.sources.tables import Store, TableSpec, with_shared_store
from searchlens.streaming.alerts import CHECK_INTERVAL, slot_totals

__all__ = ["alert_cooldown_outbox", "alert_daily_cost_replay", "alert_silence_replay"]

ALERT_STATE = TableSpec("alert_state", f"alert_name string, {ALERT_STATE_SCHEMA}")
SPIKE_OUTBOX = TableSpec(
    "spike_outbox",
    "alert_name string, fired_at timestamp, observed double, fire_count bigint",
    time_column="fired_at",
    unit="month",
)


def alert_cooldown_outbox(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the spike alerts at every check so far and return all notifications.

    Each run aggregates only new log files into stored per-check totals, so a late-arriving event
    always counts toward the check for its event time. Sent notifications are never duplicated or
    modified.
    """
    settings = with_shared_store(spark, settings)
    store = Store.of(spark, settings)
    outbox = store.table(SPIKE_OUTBOX)
    ticks = settings.ticks(CHECK_INTERVAL)
    signals = replay.detect_fleet_spikes(
        slot_totals(Feeds(spark, data_dir, settings)), ticks
    )
    sent = outbox.read() if outbox.exists() else None
    # Materialize the firings first, because appending to the outbox changes their input.
    firings = store.saved(
        "spike_firings", cooldown.apply_cooldown(signals, ticks, sent=sent)
    )
    outbox.append(firings.where("is_new"))
    store.table(ALERT_STATE).upsert(cooldown.get_alert_states(firings), ["alert_name"])
    return outbox.read()


def alert_daily_cost_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store and return the hourly checks at which monitoring had used over 10 credits that day."""
    ticks = settings.ticks(STANDING_ALERTS[DAILY_COST].every)
    metering = Feeds(spark, data_dir, settings).own_metering(ticks.seen(DAY))
    signals = replay.detect_daily_cost_breaches(metering, ticks)
    return _store_alert_replay(Store.of(spark, settings), DAILY_COST, signals, ticks)


def alert_silence_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store and return the 15-minute checks with no search requests in the previous 30 minutes."""
    ticks = settings.ticks(STANDING_ALERTS[SILENCE].every)
    requests = Feeds(spark, data_dir, settings).request_times(settings.history)
    signals = replay.detect_traffic_gaps(requests, ticks)
    return _store_alert_replay(Store.of(spark, settings), SILENCE, signals, ticks)


def _store_alert_replay(
    store: Store, name: str, signals: DataFrame, ticks: Ticks
) -> DataFrame:
    """Store an alert's full firing history, upsert its state, and return the firings."""
    detail_cols = signals.drop("tick").columns
    firings = cooldown.apply_cooldown(
        signals.withColumn("alert_name", lit(name)), ticks
    )
    stored_firings = store.saved(f"{name}_firings", firings)
    store.table(ALERT_STATE).upsert(
        cooldown.get_alert_states(stored_firings), ["alert_name"]
    )
    return stored_firings.select(
        col("fired_at").alias("evaluated_at"), *detail_cols, "fire_count"
    )
