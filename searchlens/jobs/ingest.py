"""Load the event log into a typed request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.functions.times import EVENT_TIME
from searchlens.operators.requests import parse_requests
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import REQUEST_SCHEMA
from searchlens.sources.tables import Store, TableSpec

__all__ = ["ingest_request_log"]

RECENT_REQUESTS = TableSpec(
    "recent_requests", f"{REQUEST_SCHEMA}, raw_event string", EVENT_TIME
)


def ingest_request_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Write the search requests in the lookback window to a typed table, with their raw events.

    Missing core fields are filled with defaults. A ``strict`` load instead leaves missing fields
    null, and fails on a malformed number without modifying the stored table.
    """
    feeds = Feeds(spark, data_dir, settings)
    if strict:
        events = feeds.events(settings.recent)
        requests = parse_requests(events, settings.log_format, strict=True)
    else:
        requests = feeds.recent_requests()
    table = Store.of(spark, settings).table(RECENT_REQUESTS)
    table.overwrite(requests)
    return table.read()
