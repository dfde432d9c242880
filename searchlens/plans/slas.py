"""Reports on SLA targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import slas
from searchlens.operators.requests import OUTCOME, SERVICE, STATUS
from searchlens.periods import DAY, HOUR, Period
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = ["sla_compliance", "sla_breaches", "sla_breach_episodes", "sla_error_budgets"]


def sla_compliance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each SLA target against its service's requests from the last hour."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(settings.last(HOUR), fields=[SERVICE, *OUTCOME])
    return slas.sla_compliance(requests, feeds.read("slas"))


def sla_breaches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the currently breached SLA targets for the operations dashboard."""
    return slas.sla_breaches(sla_compliance(spark, data_dir, settings))


def sla_breach_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group each SLA target's consecutive breached hours into episodes over the full history."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(
        Period(end=settings.as_of), fields=[SERVICE, *OUTCOME]
    )
    return slas.sla_breach_episodes(requests, feeds.read("slas"))


def sla_error_budgets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each service's error budget for the last month and burn rate for the last day."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.filled_requests(settings.last_months(1), fields=[SERVICE, STATUS])
    return slas.compute_error_budgets(requests, feeds.read("slas"), settings.last(DAY))
