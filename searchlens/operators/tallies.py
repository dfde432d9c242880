"""Single-pass exact percentiles and distinct counts for groups of any size.

``build_histograms`` counts each group's requests per latency value and lists its distinct users
or query texts. This pre-aggregation is combined map-side and spreads a hot key over many tasks.
The metrics below then aggregate the histograms, so a percentile buffers one counter per distinct
millisecond rather than individual requests. Histograms from different batches can be unioned.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    grouping,
    lit,
    size,
    try_divide,
    when,
    xxhash64,
)

from searchlens.functions.exact import INTEGER_DECIMAL, percent, rounded_quotient
from searchlens.functions.labels import null_as_false
from searchlens.operators.requests import LATENCY, is_error

PERCENTILES = (50, 90, 95, 99)
LARGE_GROUP = 10_000


def build_histograms(
    requests: DataFrame,
    keys: Sequence[str],
    distinct: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate each group to one row per latency and one per value of each ``distinct`` column.

    ``requests``, ``errors`` and the given ``sums`` are set on latency rows and null elsewhere.
    A ``distinct`` column is null outside its own rows, so counting it gives its distinct count.
    """
    agg_exprs = {"requests": count("*"), "errors": count_if("is_error")}
    agg_exprs.update({name: F.sum(name) for name in sums or {}})
    enriched = requests.withColumns({"is_error": is_error(), **(sums or {})})
    if not distinct:
        return enriched.groupBy(*keys, LATENCY).agg(
            *(agg_exprs[name].alias(name) for name in agg_exprs)
        )
    grouping_sets = [[*keys, column] for column in (LATENCY, *distinct)]
    is_latency_row = grouping(LATENCY) == 0
    return enriched.groupingSets(grouping_sets, *keys, LATENCY, *distinct).agg(
        *(when(is_latency_row, agg_exprs[name]).alias(name) for name in agg_exprs)
    )


def preaggregate_large_groups(
    requests: DataFrame, keys: Sequence[str], distinct: Sequence[str]
) -> DataFrame:
    """Build histograms for groups over ``LARGE_GROUP`` requests; others keep one row per request.

    Small groups produce more histogram rows than requests, and those would be shuffled twice.
    Skipping pre-aggregation shuffles a small group once, as one row per task, and spreads only
    large groups across tasks. Use ``distinct_count`` to count the ``distinct`` values. The input
    is scanned three times.
    """
    hashed_requests = requests.withColumn("group_hash", xxhash64(*keys))
    group_sizes = hashed_requests.groupBy("group_hash").count()
    # At most one hash per LARGE_GROUP requests. On a collision, a small group is aggregated too.
    large_group_hashes = broadcast(
        group_sizes.where(col("count") > LARGE_GROUP).drop("count")
    )
    small_group_rows = hashed_requests.join(
        large_group_hashes, "group_hash", "left_anti"
    ).select(
        *keys,
        LATENCY,
        lit(1).alias("requests"),
        null_as_false(is_error()).cast("int").alias("errors"),
        *(col(name).alias(f"untallied_{name}") for name in distinct),
    )
    histograms = build_histograms(
        hashed_requests.join(large_group_hashes, "group_hash", "left_semi"),
        keys,
        distinct,
    )
    return histograms.unionByName(small_group_rows, allowMissingColumns=True)


def distinct_count(name: str) -> Column:
    """Count the unique non-null values of a ``distinct`` column of ``preaggregate_large_groups``."""
    return count(name) + size(collect_set(f"untallied_{name}"))


def aggregate_small_groups(
    histograms: DataFrame, keys: Sequence[str], *metrics: Column
) -> DataFrame:
    """Aggregate metrics per group, optimized for many small groups.

    Spark falls back to sort-based aggregation in this case, which is fast only when the first
    key resolves most comparisons, so a hash of all keys is used as the leading key.
    """
    grouped = histograms.groupBy(xxhash64(*keys).alias("key_hash"), *keys)
    return grouped.agg(*metrics).drop("key_hash")


def request_count(condition: Column | None = None) -> Column:
    """Count requests, optionally only those whose latency satisfies ``condition``."""
    counts = col("requests") if condition is None else when(condition, col("requests"))
    return coalesce(F.sum(counts), lit(0))


def error_count() -> Column:
    return coalesce(F.sum("errors"), lit(0))


def error_rate(scale: int = 2) -> Column:
    return percent(error_count(), request_count(), scale)


def mean_latency(scale: int | None = None) -> Column:
    """Return the mean of the non-null latencies, rounded to ``scale`` decimal places if given."""
    latency = col(LATENCY)
    non_null_count = request_count(latency.isNotNull())
    if scale is None:
        return try_divide(
            F.sum(latency.cast("double") * col("requests")), non_null_count
        )
    return rounded_quotient(
        F.sum(latency.cast(INTEGER_DECIMAL) * col("requests")), non_null_count, scale
    )


def max_latency() -> Column:
    return F.max(LATENCY)


def latency_percentile(percentile: int) -> Column:
    """Return the exact, linearly interpolated percentile of the non-null latencies.

    ``percentile`` must be one of ``PERCENTILES``, which all share one aggregation buffer. An
    integer percentile of integer values has at most two decimal places, so rounding to two only
    removes floating-point error.
    """
    values = F.percentile(LATENCY, [p / 100 for p in PERCENTILES], col("requests"))
    return F.round(values[PERCENTILES.index(percentile)], 2)
