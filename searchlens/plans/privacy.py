"""Text redaction and sensitive data audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.functions.times import EVENT_TIME
from searchlens.operators import privacy
from searchlens.operators.requests import QUERY, SERVICE, USER
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = [
    "redact_queries",
    "redact_queries_guarded",
    "redact_text_all_classes",
    "pii_audit",
    "access_audit",
]


def redact_queries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Redact SSNs, card numbers, credentials or email addresses from every logged query."""
    return _get_redacted_queries(Feeds(spark, data_dir, settings), "first_match")


def redact_queries_guarded(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Redact matches within every logged query, preserving order numbers and example addresses."""
    return _get_redacted_queries(Feeds(spark, data_dir, settings), "guarded")


def redact_text_all_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Redact all classes of sensitive data from each document, not just the first that matches."""
    documents = (
        Feeds(spark, data_dir, settings).read("documents").select("doc_id", "text")
    )
    return privacy.redact(documents, "text", "redacted_text", "all")


def pii_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report who sent PII or credentials in the last week, without exposing the query text."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.requests(settings.recent, fields=[SERVICE, USER, QUERY])
    return privacy.pii_audit(requests)


def access_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the user, role and statement for each read of the monitoring database."""
    feeds = Feeds(spark, data_dir, settings)
    return privacy.access_audit(
        feeds.read("access_log"), feeds.read("query_log"), settings.database
    )


def _get_redacted_queries(feeds: Feeds, ruleset: str) -> DataFrame:
    fields = (SERVICE, USER, QUERY)
    queries = feeds.requests(fields=fields).select(EVENT_TIME, *fields)
    return privacy.redact(queries, QUERY, "redacted_query", ruleset)
