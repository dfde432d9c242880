"""Point-in-time alert evaluation. Delivery is left to a downstream consumer of the outbox table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searchlens.jobs.alert_definitions import (
    ADVISORY_ALERTS,
    MONITORING_STALE,
    STALE_INDEX,
    STANDING_ALERTS,
    alert_inputs,
)
from searchlens.jobs.index_log import log_index_snapshots, read_logged_snapshots
from searchlens.operators import alert_rules as rules
from searchlens.operators import freshness
from searchlens.operators.merges import union_all
from searchlens.periods import Period
from searchlens.plans.health import health_checks
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.tables import Store, TableSpec, with_shared_store

__all__ = [
    "alert_sweep",
    "alert_evidence",
    "index_freshness_check",
    "monitoring_health",
]

HEALTH_CHECKS = "latest_health_checks"
OUTBOX = TableSpec(
    "alert_outbox",
    "alert_name string, fired_at timestamp, observed double, threshold double",
    time_column="fired_at",
    unit="month",
)


def alert_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    names: Collection[str] | None = None,
) -> DataFrame:
    """Evaluate the standing alerts, or a named subset, and write firing alerts to the outbox."""
    store = Store.of(spark, settings)
    with alert_inputs(Feeds(spark, data_dir, settings)) as inputs:
        measurements = union_all(
            _with_alert_name(name, STANDING_ALERTS[name].summary(inputs))
            for name in names or STANDING_ALERTS
        )
        results = store.saved(
            "latest_alert_readings",
            measurements.withColumn("fired", rules.exceeds_threshold()),
        )
    _write_to_outbox(store, settings, results)
    return results


def alert_evidence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store all current threshold breaches with the service, caller or run that caused each."""
    with alert_inputs(Feeds(spark, data_dir, settings)) as inputs:
        measurements = union_all(
            alert.readings(inputs).select(
                lit(name).alias("alert_name"),
                lit(settings.as_of).alias("evaluated_at"),
                "*",
            )
            for name, alert in {**STANDING_ALERTS, **ADVISORY_ALERTS}.items()
        )
        breaches = measurements.where(rules.exceeds_threshold())
        return Store.of(spark, settings).saved("latest_alert_evidence", breaches)


def index_freshness_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Log new index snapshots, alert on stale indexes, and return each index's freshness status."""
    settings = with_shared_store(spark, settings)
    store = Store.of(spark, settings)
    log_index_snapshots(spark, data_dir, settings)
    statuses = freshness.freshness_status(
        read_logged_snapshots(store, Period.at(settings.as_of))
    )
    stale_summary = rules.count_breaching_entities(rules.check_stale_indexes(statuses))
    _write_to_outbox(store, settings, _with_alert_name(STALE_INDEX, stale_summary))
    return statuses


def monitoring_health(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    consumed_through: datetime | None = None,
) -> DataFrame:
    """Run health checks on the monitoring rollup, event flow and stream; alert if any is critical."""
    store = Store.of(spark, settings)
    checks = health_checks(spark, data_dir, settings, consumed_through)
    checks = store.saved(HEALTH_CHECKS, checks)
    critical_summary = rules.count_breaching_entities(
        rules.check_critical_health(checks)
    )
    _write_to_outbox(
        store, settings, _with_alert_name(MONITORING_STALE, critical_summary)
    )
    return checks


def _with_alert_name(name: str, measurement: DataFrame) -> DataFrame:
    return measurement.select(lit(name).alias("alert_name"), "observed", "threshold")


def _write_to_outbox(store: Store, settings: Settings, measurements: DataFrame) -> None:
    """Insert firing alerts into the outbox, deduplicated by alert name and timestamp."""
    firing_alerts = measurements.where(rules.exceeds_threshold()).withColumn(
        "fired_at", lit(settings.as_of)
    )
    outbox = store.table(OUTBOX)
    outbox.insert_missing(
        firing_alerts, ["alert_name", "fired_at"], Period.at(settings.as_of)
    )
