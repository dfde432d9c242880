"""The audit trail of changes to the SLA targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators.sla_edits import build_sla_change_history
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.batch_tables import BatchSpec, BatchTable
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import FEED_SCHEMAS
from searchlens.sources.tables import Store, TableSpec
from searchlens.streaming.batches import for_each_batch

__all__ = ["stream_sla_change_audit"]

EDIT_LOG = BatchSpec("sla_edit_log", FEED_SCHEMAS["sla_edits"], "edited_at", "month")
SLA_HISTORY = TableSpec(
    "sla_history",
    """change_id string, change_timestamp timestamp, action string, service_name string,
    sla_metric string, new_threshold double, new_severity string""",
)


def stream_sla_change_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the net changes to SLA targets per five-minute interval as DELETE and INSERT rows.

    A late-arriving edit changes the effect of every later edit to the same target, so all edits are
    retained and the history is rebuilt from them. Change IDs are stable across rebuilds.
    """
    feeds = Feeds(spark, data_dir, settings)
    store = Store.of(spark, settings)
    edits = BatchTable(store, EDIT_LOG)
    history = store.table(SLA_HISTORY)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if edits.add(batch_df, batch_id):
            history.overwrite(
                build_sla_change_history(feeds.read("slas"), edits.read())
            )

    for_each_batch(
        feeds.read_stream("sla_edits"), SLA_HISTORY.name, store, settings, process_batch
    )
    return history.read().drop("change_id")
