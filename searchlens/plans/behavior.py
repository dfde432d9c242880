"""Reports on the search behavior of users and automated clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.functions.times import EVENT_TIME
from searchlens.operators import behavior
from searchlens.operators.requests import (
    CALLER,
    LIMIT,
    OUTCOME,
    QUERY,
    SERVICE,
    STATUS,
    USER,
    enrich_requests,
    with_local_times,
)
from searchlens.periods import DAY, HOUR
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = [
    "query_quality",
    "frustration_signals",
    "search_quality",
    "abuse_detection",
    "session_traces",
    "query_fingerprints",
    "enriched_requests",
    "local_time_requests",
]

_REQUEST_CONTEXT_COLUMNS = (EVENT_TIME, SERVICE, USER)


def query_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rate each query text from the last week by how often it fails or may return no results."""
    requests = Feeds(spark, data_dir, settings).recent_requests(
        USER, QUERY, LIMIT, *OUTCOME
    )
    return behavior.query_quality(requests)


def frustration_signals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return users who repeated a query in the last day, classified by frustration level."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(settings.last(DAY), fields=[USER, QUERY])
    return behavior.frustration_signals(requests)


def search_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report hourly result limits, latency, errors and repeats per service, using settled data."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(
        settings.settled, fields=[SERVICE, QUERY, LIMIT, *OUTCOME]
    )
    return behavior.search_quality(requests)


def abuse_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each caller in the last hour by peak request rate and recommend an action."""
    requests = Feeds(spark, data_dir, settings).requests(
        settings.last(HOUR), fields=CALLER
    )
    return behavior.abuse_detection(requests)


def session_traces(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each client session in the last week from its first request to its last."""
    fields = ("session_id", "request_id", SERVICE, QUERY, STATUS)
    return behavior.session_traces(
        Feeds(spark, data_dir, settings).recent_requests(*fields)
    )


def query_fingerprints(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last week's requests with their query fingerprint and its frequency."""
    requests = Feeds(spark, data_dir, settings).recent_requests(SERVICE, USER, QUERY)
    return behavior.with_fingerprints(
        requests.select(*_REQUEST_CONTEXT_COLUMNS, "query_text")
    )


def enriched_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Enrich the last week's requests with a user-query hash, age and normalized query text."""
    requests = Feeds(spark, data_dir, settings).recent_requests(SERVICE, USER, QUERY)
    return enrich_requests(
        requests.select(*_REQUEST_CONTEXT_COLUMNS, "query_text"), settings.as_of
    )


def local_time_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last week's requests with New York and Los Angeles times and business day."""
    requests = Feeds(spark, data_dir, settings).recent_requests(SERVICE, USER)
    return with_local_times(requests.select(*_REQUEST_CONTEXT_COLUMNS))
