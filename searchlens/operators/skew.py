"""Skew-resistant joins and group counts for data with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    unhex,
)

NUM_SALTS = 16
CELLS_PER_VALUE = 4096
BROADCAST_BYTES = 8 << 20


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    num_salts: int = NUM_SALTS,
) -> DataFrame:
    """Inner- or left-join a large fact table to a much smaller lookup table on salted keys.

    Spark broadcasts the lookup if it is small enough. Otherwise each key's fact rows are spread
    over ``num_salts`` partitions, each with a copy of the key's lookup rows, and adaptive query
    execution can split those further.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    replicated = lookup.withColumnsRenamed(key_aliases).withColumn(
        "lookup_salt", explode(sequence(lit(0), lit(num_salts - 1)))
    )
    join_on = col("salt") == col("lookup_salt")
    for key, lookup_key in key_aliases.items():
        join_on &= col(key) == col(lookup_key)
    if condition is not None:
        join_on &= condition
    salted = facts.withColumn("salt", pmod(_scatter(facts), lit(num_salts)))
    return salted.join(replicated, join_on, how).drop(
        "salt", "lookup_salt", *key_aliases.values()
    )


def semi_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose join keys also occur in ``other``, using null-safe equality.

    A small compressed file can hold millions of keys, so their size is measured first. Up to
    ``BROADCAST_BYTES`` they are broadcast to avoid shuffling ``rows``. Larger key sets use a
    sort-merge join, where adaptive query execution splits a hot key's rows across tasks.
    """
    key_aliases = {key: f"shared_{key}" for key in keys}
    other_keys = other.select(*keys).distinct().withColumnsRenamed(key_aliases)
    size_bytes = (
        other_keys.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    join_hint = "broadcast" if size_bytes <= BROADCAST_BYTES else "merge"
    join_on = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(other_keys.hint(join_hint), join_on, "left_semi")


def with_frequency(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Add column ``name`` with the row count for each value of the string column ``key``.

    A window would put all rows for a value in one partition. Instead, rows are shuffled once into
    many salt buckets per value, and only the per-bucket counts are shuffled again to be summed.
    """
    digest = coalesce(unhex(sha2(key, 256)), lit(b""))
    # Hashing every column prevents column pruning, so the count and the join reuse the same
    # shuffle files and the input is computed only once.
    bucket = F.hash("task", *rows.columns).bitwiseAND(CELLS_PER_VALUE - 1)
    salted = rows.withColumns({"digest": digest, "task": spark_partition_id()})
    salted = salted.repartition("digest", bucket)
    counts = (
        salted.groupBy(col("digest").alias("counted"), bucket.alias("cell"))
        .count()
        .select(
            "counted",
            "cell",
            F.sum("count").over(Window.partitionBy("counted")).alias(name),
        )
    )
    join_on = (col("digest") == col("counted")) & (bucket == col("cell"))
    return salted.join(counts.hint("shuffle_hash"), join_on).select(*rows.columns, name)


def _scatter(rows: DataFrame) -> Column:
    """Hash each row together with its source partition ID, for use as a salt.

    The partition ID spreads out duplicate rows. Unlike a random salt, the hash sends each row to
    the same partition when a task is retried.
    """
    return F.hash(spark_partition_id(), *rows.columns)
