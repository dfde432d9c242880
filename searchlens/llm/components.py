"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and the number of iterations is logarithmic in component size, even for long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, stack, when

from searchlens.llm.frames import materialize


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in ``edges`` to its ``root``, the smallest node in its component.

    ``edges`` has the columns ``high`` and ``low``, with ``high > low``. Each iteration is
    materialized to shared storage, so losing an executor costs at most one iteration.
    """
    while True:
        edges = materialize(edges.select("high", "low").distinct())
        node_stats = materialize(_compute_node_stats(edges))
        # In a star forest, each node has either one edge to its root or only incoming edges.
        if node_stats.where(col("links_down") + col("has_link_up") > 1).isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = _small_star(_large_star(edges, node_stats))


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        stack(lit(2), "high", "low", "low", lit(None)).alias("node", "below")
    )
    return endpoints.groupBy("node").agg(
        F.min("below").alias("lowest"),
        count("below").alias("links_down"),
        F.max(col("below").isNull().cast("int")).alias("has_link_up"),
    )


def _large_star(edges: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the smallest of the node and its neighbours.

    The centre of a large star is a hot join key. Both sides are plain tables, so adaptive query
    execution splits the skewed partition.
    """
    min_neighbours = node_stats.select(col("node").alias("low"), "lowest")
    return edges.join(min_neighbours, "low").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    low, lowest = col("low"), col("lowest")
    return edges.withColumn(
        "lowest", F.min(low).over(Window.partitionBy("high"))
    ).select(
        when(low == lowest, col("high")).otherwise(low).alias("high"),
        lowest.alias("low"),
    )
