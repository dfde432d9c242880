"""Reports on traffic baselines, anomalies and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import baselines
from searchlens.operators.requests import SERVICE
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = ["volume_anomalies", "silent_services", "volume_baseline", "volume_forecast"]


def volume_anomalies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each service's last hour of traffic with its 30-day baseline for that hour of day."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.requests(
        settings.last(baselines.ANOMALY_HISTORY), fields=[SERVICE]
    )
    return baselines.volume_anomalies(requests, settings.as_of)


def silent_services(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each service's current gap in traffic exceeds its longest historical gap."""
    requests = Feeds(spark, data_dir, settings).requests(
        settings.history, fields=[SERVICE]
    )
    return baselines.silent_services(requests, settings.as_of)


def volume_baseline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a four-week traffic baseline and spike threshold per weekday and hour."""
    baseline_period = baselines.get_baseline_period(settings.as_of)
    return baselines.volume_baseline(
        Feeds(spark, data_dir, settings).request_times(baseline_period)
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast daily requests, credits and cost 30 days ahead from the three-month trend."""
    requests = Feeds(spark, data_dir, settings).request_times(settings.last_months(3))
    return baselines.volume_forecast(requests, settings.as_of)
