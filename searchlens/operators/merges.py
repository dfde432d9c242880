"""Union, anti-join and upsert helpers. Key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def find_missing_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows of ``df`` whose keys are not in ``existing``, preserving duplicates."""
    join_key = struct(*keys)
    existing_keys = existing.select(join_key.alias("known_key")).distinct()
    return df.join(existing_keys, join_key == col("known_key"), "left_anti")


def upserted(existing: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``existing`` with ``updates`` upserted, replacing rows with matching keys."""
    return find_missing_rows(existing, updates, keys).unionByName(updates)
