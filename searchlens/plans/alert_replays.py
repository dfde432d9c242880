"""Backtest alerts at every scheduled check since monitoring began."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import replay
from searchlens.operators.baselines import BASELINE_WEEKS
from searchlens.operators.requests import OUTCOME, USER
from searchlens.periods import HOUR, MINUTE, WEEK
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = [
    "alert_spike_replay",
    "alert_volume_replay",
    "alert_seasonal_volume_replay",
    "alert_user_volume_replay",
    "alert_stale_index_replay",
]


def alert_spike_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the five-minute checks at which a latency or error-rate alert would have fired."""
    ticks = settings.ticks(5 * MINUTE)
    scan_period = ticks.seen(replay.GUARDED_WINDOW)
    requests = Feeds(spark, data_dir, settings).requests(scan_period, fields=OUTCOME)
    return replay.with_tick_times(replay.detect_spikes(requests, ticks), ticks)


def alert_volume_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the fixed-threshold and relative volume alerts at each 30-minute check."""
    ticks = settings.ticks(30 * MINUTE)
    requests = Feeds(spark, data_dir, settings).request_times(ticks.seen(WEEK))
    return replay.with_tick_times(replay.replay_volume_checks(requests, ticks), ticks)


def alert_seasonal_volume_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare trailing-hour volume with its weekday and hour baseline at each 30-minute check."""
    ticks = settings.ticks(30 * MINUTE)
    requests = Feeds(spark, data_dir, settings).request_times(
        ticks.seen(BASELINE_WEEKS * WEEK)
    )
    return replay.with_tick_times(
        replay.replay_seasonal_volume_checks(requests, ticks), ticks
    )


def alert_user_volume_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the trailing hour's top user and any over the hourly limit, every two minutes."""
    ticks = settings.ticks(2 * MINUTE)
    requests = Feeds(spark, data_dir, settings).requests(
        ticks.seen(HOUR), fields=[USER]
    )
    return replay.with_tick_times(
        replay.replay_user_volume_checks(requests, ticks), ticks
    )


def alert_stale_index_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the services known to have a stale index at each ten-minute check."""
    ticks = settings.ticks(10 * MINUTE)
    snapshots = Feeds(spark, data_dir, settings).snapshots()
    return replay.with_tick_times(
        replay.replay_stale_index_checks(snapshots, ticks), ticks
    )
