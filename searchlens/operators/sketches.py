"""Full-history metrics computed from sketches, whose size does not grow with request volume."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    trunc,
    when,
    xxhash64,
)

from searchlens.functions.times import utc_date
from searchlens.operators.requests import LATENCY
from searchlens.operators.tallies import latency_percentile, request_count

PERIOD_KEYS = ("grain", "period_start", "service_name")


def approx_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Compute latency percentiles per service by day, week and month, from daily histograms.

    Requests are pre-aggregated into 1 ms bins per day, and only these counts are rolled up to weeks
    and months. At this bin width the percentiles are exact.
    """
    with_latency = requests.where(col(LATENCY).isNotNull())
    bins = with_latency.groupBy("service_name", utc_date().alias("day"), LATENCY)
    return (
        bins.agg(count("*").alias("requests"))
        .select("*", _explode_periods(col("day")))
        .groupBy(*PERIOD_KEYS)
        .agg(
            request_count().alias("request_count"),
            *(latency_percentile(pct).alias(f"p{pct}_ms") for pct in (50, 95, 99)),
        )
    )


def approx_active_users(requests: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct users and queries per service by day, week and month.

    Weeks and months are unions of the daily HyperLogLog sketches, so a user active on several
    days counts once. The standard error is ``1.04 / sqrt(2**precision)``, by default 0.8%.
    """
    metric_cols = {"active_users": "user_name", "unique_queries": "query_text"}

    def build_sketch(column: str) -> Column:
        # Hash values first because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(col(column).isNotNull(), xxhash64(column)), precision
        )

    daily_sketches = requests.groupBy("service_name", utc_date().alias("day")).agg(
        count("*").alias("requests"),
        *(build_sketch(column).alias(name) for name, column in metric_cols.items()),
    )
    return (
        daily_sketches.select("*", _explode_periods(col("day")))
        .groupBy(*PERIOD_KEYS)
        .agg(
            F.sum("requests").alias("request_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in metric_cols
            ),
        )
    )


def approx_frequent_queries(requests: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find queries making up at least ``min_share`` of the total, to within ``min_share / 4``.

    Each partition builds a top-k sketch, and only those items are summed across partitions, so the
    long tail of rare queries is never shuffled. A partition that omits a query misses at most
    ``min_share / 8`` of the partition's rows, and its sketch overcounts by no more than that.
    """
    top_k = math.ceil(8 / min_share)
    sketches = (
        requests.where(col("query_text").isNotNull())
        .groupBy(spark_partition_id().alias("task"))
        .agg(
            expr(f"approx_top_k(query_text, {top_k}, {4 * top_k})").alias("frequent"),
            count("*").alias("total"),
        )
    )
    # Append the total as a null-keyed item to avoid a separate scan.
    total = struct(lit(None).cast("string").alias("item"), col("total").alias("count"))
    items = sketches.select(inline(array_append("frequent", total)))
    counts = items.groupBy(col("item").alias("query_text")).agg(
        F.sum("count").alias("estimated_requests")
    )
    # At most 2 / min_share queries can qualify, which bounds the unpartitioned window.
    candidates = counts.orderBy(desc("estimated_requests")).limit(
        math.ceil(2 / min_share) + 1
    )
    is_total = col("query_text").isNull()
    grand_total = F.max(when(is_total, col("estimated_requests"))).over(
        Window.partitionBy()
    )
    return candidates.withColumn("total_queries", grand_total).where(
        ~is_total
        & (col("estimated_requests") >= col("total_queries") * min_share * 0.75)
    )


def _explode_periods(day: Column) -> Column:
    """Explode a date into ``grain`` and ``period_start`` rows for its day, week and month."""
    period_starts = {
        "day": day,
        "week": trunc(day, "week"),
        "month": trunc(day, "month"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    return inline(array(*periods))
