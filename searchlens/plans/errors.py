"""Reports on failed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import errors
from searchlens.operators.requests import CALLER, QUERY, SERVICE, STATUS, USER
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = ["failed_requests", "error_breakdown", "error_classification"]


def failed_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last week's requests with a non-200 or missing status code."""
    requests = Feeds(spark, data_dir, settings).recent_requests(*CALLER, QUERY, STATUS)
    return errors.failed_requests(requests)


def error_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the last week's errors per service and status code."""
    requests = Feeds(spark, data_dir, settings).requests(
        settings.recent, fields=[SERVICE, STATUS]
    )
    return errors.error_breakdown(requests)


def error_classification(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify the last week's errors by category, with affected users and queries per hour."""
    requests = Feeds(spark, data_dir, settings).recent_requests(
        SERVICE, USER, QUERY, STATUS
    )
    return errors.classify_errors(requests)
