"""Top-N ranking with a total order, so that tie-breaking is independent of input partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last, row_number


def get_top_n(df: DataFrame, n: int, *order_by: str) -> DataFrame:
    """Return the top ``n`` rows with a 1-based rank in ``rank_no``.

    Prefix a column name with ``-`` to sort descending. Nulls always sort last. Each task keeps
    only its local top rows, and the ranking window never processes more than ``n`` rows.
    """
    sort_keys = [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]
    rank = row_number().over(Window.orderBy(*sort_keys)).cast("long")
    return df.orderBy(*sort_keys).limit(n).select(rank.alias("rank_no"), "*")
