"""Resolve rates from a manually maintained price table with possible overlaps, duplicates or gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from searchlens.operators.traffic import daily_volume
from searchlens.periods import Period

# Price types, and the defaults used when the price table has no matching entry.
SEARCH = "SEARCH"
WAREHOUSE_CREDIT_RATE = "WAREHOUSE_CREDIT_RATE"
DEFAULT_CREDITS_PER_REQUEST = 0.001
DEFAULT_PRICE = (SEARCH, DEFAULT_CREDITS_PER_REQUEST, date(2024, 1, 1), None)
USD_PER_CREDIT = 3

PRICE_KEY = ("service_type", "effective_from")


def get_daily_prices(
    pricing: DataFrame, period: Period, service_type: str = SEARCH
) -> DataFrame:
    """Return the effective rate, active price count and rate range for each day with a price.

    Exploding each price into dates turns a range join into an equi-join on date, with at most one
    row per day.
    """
    start_date = greatest("effective_from", lit(period.first_day))
    end_date = least("effective_to", lit(period.last_day))
    is_applicable = (col("service_type") == service_type) & col(
        "effective_from"
    ).isNotNull()
    return (
        pricing.where(is_applicable & (start_date <= end_date))
        .withColumn("metric_date", explode(sequence(start_date, end_date)))
        .groupBy("metric_date")
        .agg(
            _resolve_effective_rate().alias("credit_per_req"),
            count("*").alias("prices_in_force"),
            (F.max("credit_per_req") - F.min("credit_per_req")).alias("rate_range"),
        )
    )


def price_overlaps(daily_prices: DataFrame) -> DataFrame:
    """Filter the output of ``get_daily_prices`` to days with multiple active prices."""
    return daily_prices.where(col("prices_in_force") > 1)


def credits_at_stake(overlaps: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the request count and credit impact to each day in ``price_overlaps``.

    The impact is the cost difference between the day's highest and lowest rates.
    """
    daily_counts = daily_volume(requests).withColumnRenamed("day_bucket", "metric_date")
    request_count = coalesce("requests", lit(0))
    return overlaps.join(daily_counts, "metric_date", "left").select(
        *overlaps.drop("rate_range").columns,
        request_count.alias("request_count"),
        (request_count * col("rate_range")).alias("credits_at_stake"),
    )


def get_warehouse_rate(pricing: DataFrame) -> Column:
    """Return USD per compute credit from the open-ended warehouse price (stored in thousands)."""
    is_current = (col("service_type") == WAREHOUSE_CREDIT_RATE) & col(
        "effective_to"
    ).isNull()
    configured_rate = pricing.where(is_current).agg(_resolve_effective_rate()).scalar()
    return coalesce(configured_rate * 1000, lit(USD_PER_CREDIT))


def _resolve_effective_rate() -> Column:
    """Select the rate by latest ``effective_from``, then highest rate; nulls rank lowest."""
    return F.max(struct("effective_from", "credit_per_req"))["credit_per_req"]
