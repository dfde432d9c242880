"""Nightly rollups, backfills and monthly retention purges for the long-term tables."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searchlens.functions.times import EVENT_TIME
from searchlens.operators import pricing, rollups
from searchlens.operators.requests import CALLER, OUTCOME, QUERY, SERVICE, USER
from searchlens.periods import Period, add_months, start_of_day
from searchlens.session import cached
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import REQUESTS, Feeds
from searchlens.sources.schemas import FEED_SCHEMAS
from searchlens.sources.tables import Store, Table, TableSpec

__all__ = [
    "nightly_user_rollup",
    "nightly_priced_rollup",
    "backfill_priced_rollup",
    "rollup_retention_purge",
]

log = logging.getLogger(__name__)

RETENTION_YEARS = 2

USER_DAILY = TableSpec(
    "user_daily_metrics",
    FEED_SCHEMAS["rollup_archive"],
    time_column="metric_date",
    order=("service_name", "user_name"),
)
PRICED_DAILY = TableSpec(
    "priced_daily_metrics",
    """metric_date date, service_name string, total_requests bigint, unique_users bigint,
    avg_latency_ms double, p95_latency_ms double, error_count bigint, error_rate_pct double,
    total_estimated_credits double""",
    time_column="metric_date",
    unit="month",
    order=("service_name",),
)


def nightly_user_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    day: date | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Overwrite a day in the long-term table with recomputed metrics per service, user and role.

    ``day`` defaults to yesterday; set ``first_day`` to also backfill missed days.
    Returns the full table, which is seeded from the ``rollup_archive`` feed.
    """
    day = day or settings.yesterday
    days = Period.of_days(first_day or day, day)
    feeds = Feeds(spark, data_dir, settings)
    fields = [*CALLER, QUERY, *OUTCOME]
    requests = feeds.requests(days, fields=fields).select(EVENT_TIME, *fields)
    table = _get_long_term_table(feeds)
    # The rollup scans the requests several times, so cache them to avoid reparsing the log.
    with nullcontext() if REQUESTS in settings.overrides else cached(requests):
        metrics = rollups.build_user_daily_rollup(requests)
        table.replace(metrics.withColumn("ingested_at", lit(settings.as_of)), [days])
    return table.read()


def nightly_priced_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    day: date | None = None,
    first_day: date | None = None,
) -> DataFrame:
    """Store and return traffic and estimated credits per service for ``day`` (default: yesterday).

    Days with no effective price are left unpriced so that the gap is visible. Set ``first_day`` to
    also backfill missed days under the same rule.
    """
    day = day or settings.yesterday
    days = Period.of_days(first_day or day, day)
    return _store_priced_rollup(Feeds(spark, data_dir, settings), days, None)


def backfill_priced_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild and return a date range of the priced rollup in a single job.

    The range defaults to all complete days since monitoring started. Days with no effective price
    fall back to the default price.
    """
    days = Period.of_days(
        first_day or settings.monitoring_start.date(), last_day or settings.yesterday
    )
    feeds = Feeds(spark, data_dir, settings)
    return _store_priced_rollup(feeds, days, pricing.DEFAULT_CREDITS_PER_REQUEST)


def rollup_retention_purge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    years: int = RETENTION_YEARS,
) -> DataFrame:
    """Delete data older than ``years`` from the long-term table and return the remaining rows.

    Expired partitions are moved out of the table; other partitions are not modified.
    """
    table = _get_long_term_table(Feeds(spark, data_dir, settings))
    table.delete(get_expired_period(settings, years))
    return table.read()


def get_expired_period(settings: Settings, years: int = RETENTION_YEARS) -> Period:
    """Return the period before the long-term table's retention cutoff."""
    return Period(end=start_of_day(add_months(settings.as_of, -12 * years).date()))


def _get_long_term_table(feeds: Feeds) -> Table:
    return Store.of(feeds.spark, feeds.settings).seeded(
        USER_DAILY, feeds.read("rollup_archive")
    )


def _store_priced_rollup(
    feeds: Feeds, days: Period, fallback_rate: float | None
) -> DataFrame:
    prices = pricing.get_daily_prices(feeds.read("pricing"), days)
    # Safe to collect: at most one row per day in the range.
    for overlap in sorted(
        pricing.price_overlaps(prices).collect(), key=lambda row: row[0]
    ):
        log.warning(
            "%d search prices are in force on %s; using the rate %s",
            overlap.prices_in_force,
            overlap.metric_date,
            overlap.credit_per_req,
        )
    requests = feeds.requests(days, fields=[SERVICE, USER, *OUTCOME])
    table = Store.of(feeds.spark, feeds.settings).table(PRICED_DAILY)
    table.replace(rollups.build_priced_rollup(requests, prices, fallback_rate), [days])
    return table.read(days)
