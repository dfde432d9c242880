"""Service cost reporting and attribution.

Credits are kept as decimals until output so that allocations sum to the billed total.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    trunc,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType

from searchlens.functions.documents import parse_rounded_long
from searchlens.functions.exact import percent, prorate
from searchlens.functions.labels import first_matching_label
from searchlens.functions.times import (
    EVENT_TIME,
    utc_date,
    utc_hour,
    utc_month,
    utc_week,
)
from searchlens.operators.pricing import USD_PER_CREDIT, get_warehouse_rate
from searchlens.operators.ranking import get_top_n
from searchlens.operators.requests import CALLER
from searchlens.operators.skew import salted_join

SERVING = "SERVING"
CONSUMPTION_COLUMNS = {
    SERVING: "serving_credits",
    "EMBED_TEXT_TOKENS": "embedding_credits",
    "BATCH": "batch_credits",
}

# Arithmetic at the maximum precision of 38 loses scale, so use a lower precision.
_CREDITS_DECIMAL_TYPE = DecimalType(28, 9)


@dataclass(frozen=True)
class Budget:
    """A monthly credit quota and the percentage thresholds that trigger each budget level."""

    credits: int
    levels: tuple[tuple[str, int], ...]


MONITORING_BUDGET = Budget(50, (("NOTIFY", 80), ("SUSPEND", 100)))
PLATFORM_BUDGET = Budget(500, (("NOTIFY", 75), ("NOTIFY_AGAIN", 90), ("SUSPEND", 100)))


def service_costs(usage: DataFrame) -> DataFrame:
    """Convert daily usage to typed cost rows. Non-numeric token counts become null."""
    return usage.select(
        utc_date("usage_date").alias("cost_date"),
        "database_name",
        "schema_name",
        "service_name",
        "consumption_type",
        col("credits").cast("double").alias("actual_credits"),
        col("model_name").alias("embedding_model"),
        parse_rounded_long(col("tokens")).alias("token_count"),
    )


def serving_costs(serving: DataFrame) -> DataFrame:
    """Return each hourly serving charge with its cost in USD."""
    return serving.select(
        "start_time",
        "end_time",
        "service_name",
        "database_name",
        "schema_name",
        col("credits").cast("double").alias("serving_credits"),
        _credits_to_usd("credits", 4).cast("double").alias("serving_cost_usd"),
        "service_id",
    )


def allocate_credits(
    requests: DataFrame,
    charges: DataFrame,
    pool_keys: Sequence[str],
    member_keys: Sequence[str],
) -> DataFrame:
    """Allocate each cost pool's ``credits`` to its members in proportion to their request counts.

    Returns one row per pool and member with ``request_count``, the pool totals ``pool_requests``
    and ``pool_credits``, and the member's ``attributed_credits`` rounded to 6 decimal places.
    Credits are null for pools with no charges. Requests with a null pool key are excluded.
    """
    # Filter null pool keys before the join so that both uses of the counts share one scan.
    for key in pool_keys:
        requests = requests.where(col(key).isNotNull())
    member_counts = requests.groupBy(*pool_keys, *member_keys).agg(
        count("*").alias("request_count")
    )
    pool_totals = (
        member_counts.select(*pool_keys, "request_count")
        .unionByName(charges.select(*pool_keys, "credits"), allowMissingColumns=True)
        .groupBy(*pool_keys)
        .agg(
            F.sum("request_count").alias("pool_requests"),
            F.sum("credits").alias("pool_credits"),
        )
    )
    attributed_credits = prorate(
        "pool_credits", col("request_count"), col("pool_requests"), 6
    )
    return salted_join(member_counts, pool_totals, pool_keys).withColumn(
        "attributed_credits", attributed_credits
    )


def cost_by_user(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Allocate each service's daily cost by user and role."""
    return _allocate_service_costs(
        requests, usage, utc_date, ("user_name", "role_name")
    ).select(
        "user_name",
        "role_name",
        "service_name",
        col("period").alias("usage_date"),
        "request_count",
        col("pool_requests").alias("total_daily_requests"),
        percent("request_count", "pool_requests").alias("pct_of_daily_traffic"),
        _coalesce_to_zero("pool_credits").alias("service_actual_credits"),
        col("attributed_credits").cast("double").alias("attributed_credits_actual"),
        col("attributed_cost_usd").cast("double"),
    )


def chargeback_by_role(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Allocate each service's weekly cost to the roles that used it."""
    return _allocate_service_costs(requests, usage, utc_week, ("role_name",)).select(
        "role_name",
        "service_name",
        col("period").alias("usage_week"),
        col("request_count").alias("weekly_requests"),
        col("pool_requests").alias("total_weekly_requests"),
        percent("request_count", "pool_requests").alias("pct_of_weekly_traffic"),
        _coalesce_to_zero("pool_credits").alias("service_actual_weekly_credits"),
        col("attributed_credits").cast("double").alias("attributed_credits_actual"),
        col("attributed_cost_usd").cast("double"),
    )


def cost_showback(requests: DataFrame, usage: DataFrame) -> DataFrame:
    """Roll up the same allocations that ``cost_by_user`` reports into monthly totals per team."""
    allocations = _allocate_service_costs(
        requests, usage, utc_date, ("user_name", "role_name")
    )
    return allocations.groupBy(
        col("role_name").alias("team_identifier"),
        trunc("period", "month").alias("billing_month"),
    ).agg(
        F.sum("request_count").alias("total_requests"),
        F.sum("attributed_credits").cast("double").alias("total_credits"),
        F.sum("attributed_cost_usd").cast("double").alias("total_cost_usd"),
    )


def cost_by_service(
    requests: DataFrame, usage: DataFrame, as_of: datetime
) -> DataFrame:
    """Full outer join each service's monthly cost by consumption type with its traffic."""
    traffic = requests.groupBy("service_name", utc_month().alias("usage_month")).agg(
        count("*").alias("monthly_requests"),
        count_distinct("user_name").alias("unique_users"),
    )
    monthly_usage = usage.groupBy(
        "service_name", utc_month("usage_date").alias("usage_month")
    ).agg(
        *(
            _sum_credits(consumption_type).alias(name)
            for consumption_type, name in CONSUMPTION_COLUMNS.items()
        ),
        F.sum("credits").alias("credits"),
        try_sum(parse_rounded_long(col("tokens"))).alias("total_tokens_consumed"),
    )
    credits = coalesce("credits", lit(0))
    credits_per_request = prorate(credits, 1, col("monthly_requests"), 8)
    return traffic.join(monthly_usage, ["service_name", "usage_month"], "full").select(
        "service_name",
        "usage_month",
        "monthly_requests",
        "unique_users",
        *(_coalesce_to_zero(name).alias(name) for name in CONSUMPTION_COLUMNS.values()),
        credits.cast("double").alias("total_actual_credits"),
        _credits_to_usd(credits, 2).cast("double").alias("total_cost_usd"),
        "total_tokens_consumed",
        credits_per_request.cast("double").alias("actual_credit_per_request"),
        (col("usage_month") == as_of.date().replace(day=1)).alias("is_current_month"),
    )


def daily_compute_costs(metering: DataFrame, pricing: DataFrame) -> DataFrame:
    """Sum daily credits per warehouse and estimate their cost at the configured rate."""
    daily_credits = metering.groupBy(
        utc_date("start_time").alias("usage_date"), "warehouse_name"
    ).agg(F.sum("credits_used").cast("double").alias("total_credits"))
    return daily_credits.withColumn(
        "estimated_cost_usd", col("total_credits") * get_warehouse_rate(pricing)
    )


def compute_cost_attribution(requests: DataFrame, metering: DataFrame) -> DataFrame:
    """Allocate each metered hour's compute credits to the callers active in that hour."""
    return _allocate_compute_costs(requests, metering).select(
        "hour_bucket",
        *CALLER,
        "request_count",
        col("attributed_credits").cast("double"),
        col("attributed_cost_usd").cast("double"),
    )


def top_spenders(
    requests: DataFrame, metering: DataFrame, top_n: int = 50
) -> DataFrame:
    """Return the top callers by compute cost, with per-role totals over those callers only."""
    caller_costs = (
        _allocate_compute_costs(requests, metering)
        .groupBy(*CALLER)
        .agg(
            F.sum("attributed_cost_usd").alias("total_cost_usd"),
            F.sum("attributed_credits").cast("double").alias("total_credits"),
            F.sum("request_count").alias("total_requests"),
        )
    )
    role_total = F.sum("total_cost_usd").over(Window.partitionBy("role_name"))
    role_cost = when(col("role_name").isNotNull(), role_total)
    return (
        get_top_n(caller_costs, top_n, "-total_cost_usd", *CALLER)
        .withColumn("role_cost_usd", role_cost.cast("double"))
        .withColumn("total_cost_usd", col("total_cost_usd").cast("double"))
    )


def spend_by_role(spenders: DataFrame) -> DataFrame:
    """Summarize the ``top_spenders`` costs by role."""
    return (
        spenders.where(col("role_name").isNotNull())
        .groupBy("role_name")
        .agg(
            count("*").alias("callers"), F.max("role_cost_usd").alias("total_cost_usd")
        )
    )


def budget_burn(metering: DataFrame, budget: Budget = MONITORING_BUDGET) -> DataFrame:
    """Compute each warehouse's month-to-date credits and the highest budget level reached."""
    intervals = metering.groupBy("warehouse_name", "start_time").agg(
        F.sum("credits_used").alias("credits")
    )
    # Each window partition holds one month of metering intervals for one warehouse.
    mtd_window = (
        Window.partitionBy("warehouse_name", utc_month("start_time"))
        .orderBy("start_time")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = intervals.withColumn("spent", F.sum("credits").over(mtd_window))
    running_totals = running_totals.withColumn(
        "peak", F.max("spent").over(mtd_window).cast(_CREDITS_DECIMAL_TYPE)
    )
    levels_desc = sorted(budget.levels, key=lambda level: level[1], reverse=True)
    level_rules = [
        (name, col("peak") * 100 >= budget.credits * pct) for name, pct in levels_desc
    ]
    mtd_credits = col("spent").cast("double")
    return running_totals.select(
        "warehouse_name",
        "start_time",
        mtd_credits.alias("month_to_date_credits"),
        (mtd_credits * 100 / budget.credits).alias("pct_of_quota"),
        first_matching_label(level_rules, "OK").alias("budget_level"),
    )


def billing_reconciliation(
    requests: DataFrame, usage: DataFrame, serving: DataFrame
) -> DataFrame:
    """Reconcile daily billed usage with hourly serving charges and traffic per service and day."""

    def aggregate_daily(
        df: DataFrame, time_column: str, *aggregations: Column
    ) -> DataFrame:
        filtered = df.where(col("service_name").isNotNull())
        return filtered.groupBy(
            "service_name", utc_date(time_column).alias("cost_date")
        ).agg(*aggregations)

    join_keys = ["service_name", "cost_date"]
    traffic = aggregate_daily(requests, EVENT_TIME, count("*").alias("requests"))
    daily_usage = aggregate_daily(
        usage,
        "usage_date",
        F.sum("credits").alias("billed"),
        _sum_credits(SERVING).alias("daily"),
    )
    serving_charges = aggregate_daily(
        serving, "start_time", F.sum("credits").alias("hourly")
    )

    daily_credits, hourly_credits = (
        col(name).cast(_CREDITS_DECIMAL_TYPE) for name in ("daily", "hourly")
    )
    discrepancy = coalesce(daily_credits, lit(0)) - coalesce(hourly_credits, lit(0))
    unallocated_credits = when(col("requests").isNull(), col("billed"))
    status_rules = [
        ("UNBILLED", col("billed").isNull()),
        ("MISMATCH", discrepancy != 0),
    ]
    return (
        traffic.join(daily_usage, join_keys, "full")
        .join(serving_charges, join_keys, "full")
        .select(
            *join_keys,
            coalesce("requests", lit(0)).alias("request_count"),
            col("billed").cast("double").alias("billed_credits"),
            col("daily").cast("double").alias("daily_serving_credits"),
            col("hourly").cast("double").alias("hourly_serving_credits"),
            discrepancy.cast("double").alias("serving_gap"),
            _coalesce_to_zero(unallocated_credits).alias("unallocated_credits"),
            first_matching_label(status_rules, "MATCHED").alias("recon_status"),
        )
    )


def _allocate_service_costs(
    requests: DataFrame,
    usage: DataFrame,
    truncate_to_period: Callable[[str], Column],
    member_keys: Sequence[str],
) -> DataFrame:
    """Allocate each service's credits per ``period``, deriving USD cost from rounded credits."""
    allocations = allocate_credits(
        requests.withColumn("period", truncate_to_period(EVENT_TIME)),
        usage.withColumn("period", truncate_to_period("usage_date")),
        ("service_name", "period"),
        member_keys,
    )
    return allocations.withColumn(
        "attributed_cost_usd", _credits_to_usd("attributed_credits", 4)
    )


def _allocate_compute_costs(requests: DataFrame, metering: DataFrame) -> DataFrame:
    """Allocate hourly metered credits to callers, deriving USD cost from unrounded credits."""
    charges = metering.select(
        utc_hour("start_time").alias("hour_bucket"),
        col("credits_used").alias("credits"),
    )
    allocations = allocate_credits(
        requests.withColumn("hour_bucket", utc_hour()),
        charges,
        ("hour_bucket",),
        CALLER,
    )
    cost = prorate(
        "pool_credits", col("request_count") * USD_PER_CREDIT, col("pool_requests"), 4
    )
    metered = allocations.where(col("pool_credits").isNotNull())
    return metered.withColumn("attributed_cost_usd", cost)


def _sum_credits(consumption_type: str) -> Column:
    return F.sum(when(col("consumption_type") == consumption_type, col("credits")))


def _credits_to_usd(credits: Column | str, scale: int) -> Column:
    credits = col(credits) if isinstance(credits, str) else credits
    return F.round(credits.cast(_CREDITS_DECIMAL_TYPE) * USD_PER_CREDIT, scale)


def _coalesce_to_zero(credits: Column | str) -> Column:
    return coalesce(credits, lit(0)).cast("double")
