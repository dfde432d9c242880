"""Size write tasks by the estimated in-memory size of their rows.

Each write task sorts its uncompressed output by date. Spark's rebalancing uses compressed shuffle
bytes instead, so the better the data compresses, the more each task has to sort.
"""

from __future__ import annotations

import math
import re
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lit,
    octet_length,
    pmod,
    unix_date,
    xxhash64,
)

from searchlens.sources.literals import create_literal_df

_FIELD_BYTES = 16
_MIN_PARTITION_BYTES = 4 << 20


def repartition_by_size(df: DataFrame, date_column: str) -> DataFrame:
    """Repartition so that each partition is about Spark's advisory partition size, uncompressed.

    Each date is assigned a byte range by cumulative size, and the total range is split evenly.
    Small dates therefore share a partition, while large dates are split by row hash. Collects one
    row per date to the driver.
    """
    spark = df.sparkSession
    day = unix_date(date_column)
    day_sizes = dict(
        sorted(df.groupBy(day).agg(F.sum(_estimate_row_bytes(df))).collect())
    )
    if not day_sizes:
        return df
    total_bytes = sum(day_sizes.values())
    min_tasks = min(
        total_bytes // _MIN_PARTITION_BYTES, spark.sparkContext.defaultParallelism
    )
    num_tasks = max(
        math.ceil(total_bytes / _get_advisory_partition_bytes(spark)), min_tasks
    )

    ranges = list(
        zip(day_sizes, accumulate(day_sizes.values(), initial=0), day_sizes.values())
    )
    ranges_df = create_literal_df(
        spark, ranges, "line_day int, line_start bigint, line_bytes bigint"
    )
    offset = ranges_df["line_start"] + pmod(
        xxhash64(*df.columns), ranges_df["line_bytes"]
    )
    joined_df = df.join(broadcast(ranges_df), day == ranges_df["line_day"], "left")
    return joined_df.repartitionById(
        num_tasks, (offset / total_bytes * num_tasks).cast("int")
    ).select(*df.columns)


def _estimate_row_bytes(df: DataFrame) -> Column:
    varlen_cols = (name for name, dtype in df.dtypes if dtype in ("string", "binary"))
    fixed_bytes = lit(_FIELD_BYTES * len(df.columns)).cast("long")
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in varlen_cols), fixed_bytes
    )


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.search(r"(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
