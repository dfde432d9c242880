"""Shared DataFrame helpers for lineage truncation and skew-resistant joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from searchlens.session import new_checkpoint_path

NUM_SALTS = 256
BROADCAST_BYTES = 16 << 20


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def select_texts(
    docs: DataFrame, id_col: str, text_col: str, *extra_cols: Column
) -> DataFrame:
    """Select ``doc_id``, ``text_hash``, ``text`` (nulls as empty strings) and ``extra_cols``.

    The hash distinguishes rows that share an id, so that results can be joined back to them.
    """
    doc_id, text_hash = _row_key(id_col, text_col)
    return docs.select(
        doc_id, text_hash, _text_or_empty(text_col).alias("text"), *extra_cols
    )


def semi_join_documents(
    docs: DataFrame,
    keys_to_keep: DataFrame,
    *,
    drop_repeats: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the full rows of ``docs`` whose ``doc_id`` and ``text_hash`` are in ``keys_to_keep``.

    With ``drop_repeats``, rows are deduplicated by id and text, and each task drops its local
    duplicates before the shuffle. Otherwise, adaptive query execution splits heavily duplicated
    rows across tasks. The texts are shuffled once, and only the keys are held in memory.
    """
    # Cast both join keys to the same type so the join can reuse the window's partitioning.
    key_type = "struct<doc_id: bigint, text_hash: bigint>"
    join_key = struct(*_row_key(id_col, text_col)).cast(key_type).alias("key")
    keys = keys_to_keep.select(
        struct("doc_id", "text_hash").cast(key_type).alias("key")
    ).distinct()
    rows = docs.select(join_key, row_as_struct(docs))
    if drop_repeats:
        dedup_window = Window.partitionBy("key").orderBy(
            xxhash64(col("row").cast("string"))
        )
        rows = rows.withColumn("repeat", row_number().over(dedup_window)).where(
            "repeat = 1"
        )
    return rows.join(materialize(keys).hint("shuffle_hash"), "key").select("row.*")


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the session's shared folder and read them back, to tolerate executor loss."""
    spark = rows.sparkSession
    checkpoint_path = new_checkpoint_path(spark)
    rows.write.parquet(checkpoint_path)
    return spark.read.schema(rows.schema).parquet(checkpoint_path)


def materialize_with_row_ids(rows: DataFrame) -> DataFrame:
    """Materialize rows with a ``row`` id column that is unique even across duplicate rows."""
    return materialize(rows.withColumn("row", monotonically_increasing_id()))


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, *salt_cols: str
) -> DataFrame:
    """Left-join ``lookup`` (one row per key) using a null-safe, salted join to handle skew.

    Each key's rows are distributed across ``NUM_SALTS`` tasks. Its lookup row is replicated only
    for the salts in use, which avoids fan-out for rare keys. This reads ``rows`` twice, so the
    values in ``salt_cols`` must be deterministic.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(*salt_cols), lit(NUM_SALTS)))
    salted = salted.withColumn("join_key", struct(key))
    lookup = lookup.withColumn("join_key", struct(key)).drop(key)
    salted_lookup = (
        salted.select("join_key", "salt").distinct().join(lookup, "join_key")
    )
    return salted.join(salted_lookup, ["join_key", "salt"], "left").drop(
        "join_key", "salt"
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, *salt_cols: str
) -> DataFrame:
    """Join like ``join_salted``, but broadcast ``lookup`` if it fits in ``BROADCAST_BYTES``."""
    n_bytes = (
        lookup.agg(F.sum(octet_length(to_json(row_as_struct(lookup))))).first()[0] or 0
    )
    if n_bytes > BROADCAST_BYTES:
        return join_salted(rows, lookup, key, *salt_cols)
    lookup = broadcast(lookup.withColumnRenamed(key, "join_key"))
    return rows.join(lookup, col(key).eqNullSafe(col("join_key")), "left").drop(
        "join_key"
    )


def _text_or_empty(text_col: str) -> Column:
    return coalesce(column(text_col).cast("string"), lit(""))


def _row_key(id_col: str, text_col: str) -> tuple[Column, Column]:
    doc_id = column(id_col).cast("long")
    return doc_id.alias("doc_id"), xxhash64(_text_or_empty(text_col)).alias("text_hash")
