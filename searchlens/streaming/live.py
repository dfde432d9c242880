"""Low-latency streams for paging, whose results are emitted within minutes and never updated.

The other streams update past results when late events arrive, which suits reporting. Notifications
cannot be retracted, so these two streams are append-only. Both write plain Parquet, which a
downstream notification service can read as a streaming source.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from searchlens.functions.times import utc_month
from searchlens.operators import live
from searchlens.operators.requests import OUTCOME, SERVICE
from searchlens.periods import DAY, EPOCH, MICROSECOND, Period, floor_timestamp
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.batch_tables import BATCH, BatchSpec, BatchTable
from searchlens.sources.feeds import Feeds
from searchlens.sources.scans import create_stream_reader
from searchlens.sources.tables import Store, with_shared_store
from searchlens.streaming.batches import AppendOnlyTable, for_each_batch

__all__ = ["stream_live_service_metrics", "stream_live_notifications"]

log = logging.getLogger(__name__)

OPEN_WINDOWS = BatchSpec(
    "live_open_windows",
    """window_end timestamp, service_name string, request_count bigint, timed_count bigint,
    latency_total double, slow_count bigint, error_count bigint, late_count bigint,
    overtaken_count bigint, newest timestamp""",
    time_column="window_end",
    order=(SERVICE,),
)
LIVE_METRICS = BatchSpec(
    "live_service_metrics",
    """window_end timestamp, service_name string, request_count bigint, avg_latency_ms double,
    slow_count bigint, error_count bigint, late_count bigint""",
    time_column="window_end",
    unit="month",
)
LIVE_NOTIFICATIONS = AppendOnlyTable(
    "live_notifications",
    """service_name string, changed_at timestamp, new_state string, error_rate_pct double,
    fire_count bigint""",
    split_by="month",
)


def stream_live_service_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each service's five-minute window metrics once, when the watermark closes the window.

    No request is dropped: if its window has already closed, it is counted as late in an open one.
    """
    store = Store.of(spark, settings)
    watermark_delay = settings.settle_time
    open_windows = BatchTable(store, OPEN_WINDOWS)
    closed_windows = BatchTable(store, LIVE_METRICS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_max_ts = _get_max_event_time(
            open_windows.entries().where(col(BATCH) < batch_id)
        )
        open_windows.add(
            live.aggregate_partial_windows(batch_df, prev_max_ts, watermark_delay),
            batch_id,
        )
        if (
            num_late := open_windows.batch(batch_id)
            .agg(F.sum("overtaken_count"))
            .first()[0]
        ):
            log.warning(
                "batch %d has %d requests for windows already closed",
                batch_id,
                num_late,
            )
        bounds = (
            ts - watermark_delay + MICROSECOND
            for ts in (prev_max_ts, _get_max_event_time(open_windows.entries()))
        )
        closed_windows.add(
            live.merge_partial_windows(open_windows.read(Period(*bounds))), batch_id
        )
        open_windows.delete(
            Period(end=floor_timestamp(prev_max_ts - watermark_delay, DAY))
        )

    # Process any backlog in a single batch so that file order cannot close a window early.
    feeds = Feeds(spark, data_dir, replace(settings, max_files_per_batch=None))
    requests = feeds.request_stream(SERVICE, *OUTCOME).drop("raw_event")
    for_each_batch(requests, LIVE_METRICS.name, store, settings, process_batch)
    return closed_windows.read()


def stream_live_notifications(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Emit a notification whenever a closed window fires or resolves a service's error alert.

    In ``availableNow`` mode, the window metrics are updated first. A long-running stream reads the
    windows written by a concurrent ``stream_live_service_metrics`` job.
    """
    settings = with_shared_store(spark, settings)
    store = Store.of(spark, settings)
    if not settings.stream_interval:
        stream_live_service_metrics(spark, data_dir, settings)
    metrics_path = store.path(LIVE_METRICS.name)
    store.files.make_folder(metrics_path)
    reader = create_stream_reader(spark, LIVE_METRICS.schema, None).option(
        "recursiveFileLookup", True
    )
    notifications = live.build_notifications(reader.parquet(metrics_path))
    LIVE_NOTIFICATIONS.fill(notifications, utc_month("changed_at"), store, settings)
    return LIVE_NOTIFICATIONS.read(store).drop("month")


def _get_max_event_time(parts: DataFrame) -> datetime:
    return (
        EPOCH + (parts.agg(unix_micros(F.max("newest"))).first()[0] or 0) * MICROSECOND
    )
