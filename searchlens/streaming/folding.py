"""Nightly compaction of the tables that streams write with one partition per micro-batch."""

from __future__ import annotations

from pyspark.sql import SparkSession

from searchlens.session import map_concurrently
from searchlens.settings import Settings
from searchlens.sources.batch_tables import BatchTable
from searchlens.sources.tables import Store
from searchlens.streaming import alerts, metrics, sla_audit, totals

MERGED_TABLES = {
    spec.name: spec
    for spec in (
        totals.ARRIVAL_TOTALS,
        totals.HOURLY_SERVICE_TOTALS,
        totals.DAILY_USER_TOTALS,
        metrics.HOURLY_METRICS,
        alerts.SLOT_LATENCIES,
        alerts.MINUTE_COUNTS,
        alerts.SLOT_TOTALS,
        alerts.FLEET_SLOT_TOTALS,
        sla_audit.EDIT_LOG,
    )
}


def fold_batches(spark: SparkSession, data_dir: str, settings: Settings) -> None:
    """Compact accumulated batches without changing query results. All streams must be stopped."""
    store = Store.of(spark, settings)
    map_concurrently(
        spark, lambda spec: BatchTable(store, spec).fold(), MERGED_TABLES.values()
    )
