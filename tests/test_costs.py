"""Tests for cost allocation and budget tracking."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from searchlens import Period
from searchlens.operators import costs, pricing
from searchlens.plans.costs import cost_by_user
from tests.building import ago, create_feed_df, request, requests
from tests.comparing import collect_sorted_rows


def test_daily_billed_credits_are_fully_allocated(spark, sample_dir):
    daily_costs = cost_by_user(spark, sample_dir).where(
        "attributed_credits_actual IS NOT NULL"
    )
    cost_pools = daily_costs.groupBy(
        "service_name", "usage_date", "service_actual_credits"
    ).agg(
        F.sum("attributed_credits_actual").alias("allocated"),
        count("*").alias("members"),
    )
    totals = collect_sorted_rows(
        cost_pools, "service_actual_credits", "allocated", "members"
    )
    assert totals
    assert all(
        abs(billed - allocated) <= 5.01e-7 * members
        for billed, allocated, members in totals
    )


def test_unbilled_day_has_null_attributed_cost(spark):
    rows = [request(), request(), request(user_name=None), request(service_name="wiki")]
    rows.append(request(service_name=None))
    usage = {
        "usage_date": ago(hours=9),
        "service_name": "shop",
        "credits": Decimal("0.5"),
    }
    allocations = costs.cost_by_user(
        requests(spark, rows), create_feed_df(spark, "usage_daily", [usage, usage])
    )
    amount_columns = (
        "service_actual_credits",
        "attributed_credits_actual",
        "attributed_cost_usd",
    )
    assert collect_sorted_rows(
        allocations, "service_name", "user_name", *amount_columns
    ) == [
        ("shop", "ann", 1, 0.666667, 2),
        ("shop", None, 1, 0.333333, 1),
        ("wiki", "ann", 0, None, None),
    ]


def test_budget_level_never_decreases_within_month(spark):
    credits_by_day = {
        (1, 1): 374,
        (1, 2): 1,
        (1, 3): 75,
        (1, 4): -300,
        (1, 5): 350,
        (2, 1): 1,
    }
    rows = (
        {
            "start_time": datetime(2025, *day),
            "warehouse_name": "w",
            "credits_used": Decimal(amount),
        }
        for day, amount in credits_by_day.items()
    )
    burn_df = costs.budget_burn(
        create_feed_df(spark, "metering", rows), costs.PLATFORM_BUDGET
    )
    levels = [
        level for _, level in collect_sorted_rows(burn_df, "start_time", "budget_level")
    ]
    assert levels == ["OK", "NOTIFY", "NOTIFY_AGAIN", "NOTIFY_AGAIN", "SUSPEND", "OK"]


def test_daily_prices_prefer_latest_effective_date_then_highest_rate(spark):
    def build_price(rate, start, end):
        start, end = (day and date(2025, 1, day) for day in (start, end))
        columns = ("service_type", "credit_per_req", "effective_from", "effective_to")
        return dict(zip(columns, ("SEARCH", rate, start, end)))

    rows = [
        build_price(9, 1, 2),
        build_price(2, 2, 2),
        build_price(3, 2, 2),
        build_price(5, None, 9),
        build_price(4, 4, None),
    ]
    period = Period.of_days(date(2025, 1, 1), date(2025, 1, 4))
    assert collect_sorted_rows(
        pricing.get_daily_prices(create_feed_df(spark, "pricing", rows), period)
    ) == [
        (date(2025, 1, 1), 9, 1, 0),
        (date(2025, 1, 2), 3, 3, 7),
        (date(2025, 1, 4), 4, 1, 0),
    ]
