"""Reports on service costs, monitoring costs and cost allocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import costs, pricing
from searchlens.operators.requests import CALLER, SERVICE, USER
from searchlens.periods import Period, add_months, start_of_day
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds

__all__ = [
    "service_costs",
    "serving_costs",
    "cost_by_user",
    "chargeback_by_role",
    "cost_showback",
    "cost_by_service",
    "current_month_costs",
    "daily_compute_costs",
    "compute_cost_attribution",
    "top_spenders",
    "spend_by_role",
    "budget_burn",
    "billing_reconciliation",
    "price_overlaps",
]


def service_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last year of daily billing data as typed cost rows."""
    return costs.service_costs(
        Feeds(spark, data_dir, settings).usage(settings.last_months(12))
    )


def serving_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last month of hourly serving charges in USD."""
    return costs.serving_costs(
        Feeds(spark, data_dir, settings).serving(settings.last_months(1))
    )


def cost_by_user(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate three months of daily service costs to users and roles by request share."""
    feeds = Feeds(spark, data_dir, settings)
    period = settings.last_months(3)
    return costs.cost_by_user(
        feeds.requests(period, fields=CALLER), feeds.usage(period)
    )


def chargeback_by_role(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Charge back three months of weekly service costs to roles by request share."""
    feeds = Feeds(spark, data_dir, settings)
    period = settings.last_months(3)
    return costs.chargeback_by_role(
        feeds.requests(period, fields=CALLER), feeds.usage(period)
    )


def cost_showback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly requests, credits and cost per team for the last three months."""
    feeds = Feeds(spark, data_dir, settings)
    period = settings.last_months(3)
    return costs.cost_showback(
        feeds.requests(period, fields=CALLER), feeds.usage(period)
    )


def cost_by_service(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each service's monthly cost, traffic and cost per request for the last year."""
    feeds = Feeds(spark, data_dir, settings)
    period = settings.last_months(12)
    requests = feeds.requests(period, fields=[SERVICE, USER])
    return costs.cost_by_service(requests, feeds.usage(period), settings.as_of)


def current_month_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report month-to-date cost and traffic per service without scanning earlier months."""
    feeds = Feeds(spark, data_dir, settings)
    month_to_date = Period(
        start_of_day(settings.as_of.date().replace(day=1)), settings.history.end
    )
    requests = feeds.requests(month_to_date, fields=[SERVICE, USER])
    monthly_costs = costs.cost_by_service(
        requests, feeds.usage(month_to_date), settings.as_of
    )
    return monthly_costs.drop("is_current_month")


def daily_compute_costs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the daily compute cost of the monitoring workload for the last month."""
    feeds = Feeds(spark, data_dir, settings)
    metering = feeds.own_metering(settings.last_months(1))
    return costs.daily_compute_costs(metering, feeds.read("pricing"))


def compute_cost_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate the last month of hourly monitoring credits to callers by request share."""
    feeds = Feeds(spark, data_dir, settings)
    period = settings.last_months(1)
    requests = feeds.requests(period, fields=CALLER)
    return costs.compute_cost_attribution(requests, feeds.own_metering(period))


def top_spenders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 50 callers by compute cost over the last month."""
    feeds = Feeds(spark, data_dir, settings)
    period = settings.last_months(1)
    return costs.top_spenders(
        feeds.requests(period, fields=CALLER), feeds.own_metering(period)
    )


def spend_by_role(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down the cost of the top 50 spenders by role."""
    return costs.spend_by_role(top_spenders(spark, data_dir, settings))


def budget_burn(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    budget: costs.Budget = costs.MONITORING_BUDGET,
) -> DataFrame:
    """Compare each warehouse's month-to-date credit usage with the monthly quota."""
    metering = Feeds(spark, data_dir, settings).read("metering")
    return costs.budget_burn(
        metering.where(settings.history.contains("start_time")), budget
    )


def billing_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile billing with hourly charges and traffic for each complete day in the last month."""
    feeds = Feeds(spark, data_dir, settings)
    period = Period.of_days(add_months(settings.as_of, -1).date(), settings.yesterday)
    return costs.billing_reconciliation(
        feeds.requests(period, fields=[SERVICE]),
        feeds.usage(period),
        feeds.serving(period),
    )


def price_overlaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monitored days with multiple search prices in effect, and their cost impact."""
    feeds = Feeds(spark, data_dir, settings)
    period = Period.of_days(settings.monitoring_start.date(), settings.as_of.date())
    overlaps = pricing.price_overlaps(
        pricing.get_daily_prices(feeds.read("pricing"), period)
    )
    return pricing.credits_at_stake(overlaps, feeds.request_times(period))
