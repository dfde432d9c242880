"""Small literal DataFrames, built in the JVM to avoid starting a Python worker."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from ``rows``, which may be empty, and a DDL ``schema``."""
    row_type = StructType.fromDDL(schema)
    values = array(*(struct(*map(lit, row)).cast(row_type) for row in rows))
    return spark.range(0, 1, 1, 1).select(inline(values.cast(ArrayType(row_type))))
