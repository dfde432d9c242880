"""Apply operators' edits to SLA targets and derive the change history.

Edits are ordered by timestamp and ID. A SET upserts all targets for its service and metric, and a
DELETE removes them all. The result therefore depends only on the last DELETE and the SETs after
it, so edits do not need to be applied sequentially.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    sequence,
    sha2,
    struct,
    to_json,
    when,
)

from searchlens.functions.times import floor_time, shift_timestamp
from searchlens.operators.slas import SLA_KEY
from searchlens.periods import MINUTE

SET = "SET"
DELETE = "DELETE"
INSERT = "INSERT"
TARGET_VALUES = ("threshold_value", "severity")
ADDED_BY_EDIT = "added_by_edit"


def apply_sla_edits(slas: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply all edits to the targets. Idempotent: duplicate or replayed edits have no effect.

    Targets inserted by an edit are flagged with ``added_by_edit``. If an earlier SET arrives late,
    their ``created_at`` moves back to that edit's timestamp.
    """
    if ADDED_BY_EDIT not in slas.columns:
        slas = slas.withColumn(ADDED_BY_EDIT, lit(False))
    edits = _filter_effective_edits(edits)
    deletes = edits.groupBy(*SLA_KEY).agg(
        F.max(when(_is_edit_kind(DELETE), _edit_sort_key())).alias("deleted")
    )
    is_active = _is_edit_kind(SET) & (
        col("deleted").isNull() | (_edit_sort_key() > col("deleted"))
    )
    versioned_values = struct("edited_at", "edit_id", *TARGET_VALUES)
    edit_summary = (
        edits.join(deletes, list(SLA_KEY))
        .groupBy(*SLA_KEY)
        .agg(
            bool_or(_is_edit_kind(DELETE)).alias("was_deleted"),
            F.min(when(is_active, col("edited_at"))).alias("first_set"),
            F.max(when(is_active, versioned_values)).alias("latest"),
        )
    )
    unchanged = slas.join(edit_summary, list(SLA_KEY), "left_anti")
    to_update = slas.select(*SLA_KEY, "created_at", ADDED_BY_EDIT).join(
        edit_summary.where(~col("was_deleted")), list(SLA_KEY), "left_semi"
    )
    is_added = coalesce(ADDED_BY_EDIT, lit(True))
    created_at = when(is_added, least("created_at", "first_set")).otherwise(
        col("created_at")
    )
    upserted = (
        edit_summary.where(col("latest").isNotNull())
        .join(to_update, list(SLA_KEY), "left")
        .select(
            *SLA_KEY,
            *(col("latest")[name].alias(name) for name in TARGET_VALUES),
            created_at.alias("created_at"),
            col("latest")["edited_at"].alias("updated_at"),
            is_added.alias(ADDED_BY_EDIT),
        )
    )
    return unchanged.unionByName(upserted)


def build_sla_change_history(
    slas: DataFrame, edits: DataFrame, capture_interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Return the net changes to the targets per capture interval, as DELETE and INSERT rows.

    An update emits one row of each kind, and edits that cancel out within an interval emit none.
    ``change_id`` is a hash of the row, so it is stable when the history is recomputed.
    """
    captured_at = shift_timestamp(
        floor_time("edited_at", capture_interval), capture_interval
    )
    intervals = (
        _filter_effective_edits(edits)
        .groupBy(*SLA_KEY, captured_at.alias("change_timestamp"))
        .agg(
            bool_or(_is_edit_kind(DELETE)).alias("has_delete"),
            F.max(struct("edited_at", "edit_id", "edit_kind", *TARGET_VALUES)).alias(
                "latest"
            ),
        )
    )
    original_counts = slas.groupBy(*SLA_KEY).agg(count("*").alias("original_rows"))

    # After an interval, all targets for a key have the same values; only the row count can vary.
    key_window = Window.partitionBy(*SLA_KEY).orderBy("change_timestamp")
    row_count = (
        when(col("latest.edit_kind") == DELETE, 0)
        .when(bool_or("has_delete").over(key_window), 1)
        .otherwise(coalesce("original_rows", lit(1)))
    )
    states = intervals.join(original_counts, list(SLA_KEY), "left").select(
        *SLA_KEY,
        "change_timestamp",
        *(col("latest")[name].alias(name) for name in TARGET_VALUES),
        row_count.alias("copies"),
        lead("change_timestamp").over(key_window).alias("replaced_at"),
    )
    first_edits = intervals.groupBy(*SLA_KEY).agg(
        F.min("change_timestamp").alias("replaced_at")
    )
    initial_states = slas.join(first_edits, list(SLA_KEY)).withColumn("copies", lit(1))

    # Add each state when it begins and retract it when replaced, so unchanged states net to zero.
    def build_deltas(df: DataFrame, time_col: str, sign: int) -> DataFrame:
        return df.where(col(time_col).isNotNull()).select(
            col(time_col).alias("change_timestamp"),
            *SLA_KEY,
            *TARGET_VALUES,
            (col("copies") * sign).alias("copies"),
        )

    deltas = (
        build_deltas(states, "change_timestamp", 1)
        .unionByName(build_deltas(states, "replaced_at", -1))
        .unionByName(build_deltas(initial_states, "replaced_at", -1))
    )
    changes = _compute_net_changes(deltas, "change_timestamp")
    hash_input = to_json(struct(*changes.columns), {"timeZone": "UTC"})
    return changes.withColumn("change_id", sha2(hash_input, 256)).drop("copy")


def diff_slas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the diff between two versions of the targets as DELETE and INSERT rows."""
    columns = (*SLA_KEY, *TARGET_VALUES)
    deletes = before.select(*columns, lit(-1).alias("copies"))
    inserts = after.select(*columns, lit(1).alias("copies"))
    return _compute_net_changes(deletes.unionByName(inserts)).drop("copy")


def _compute_net_changes(deltas: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the signed ``copies`` per target and emit one numbered row per net insert or delete."""
    net = col("net")
    return (
        deltas.groupBy(*group_cols, *SLA_KEY, *TARGET_VALUES)
        .agg(F.sum("copies").alias("net"))
        .where(net != 0)
        .select(
            *group_cols,
            when(net > 0, INSERT).otherwise(DELETE).alias("action"),
            *SLA_KEY,
            col("threshold_value").alias("new_threshold"),
            col("severity").alias("new_severity"),
            explode(sequence(lit(1), F.abs(net))).alias("copy"),
        )
    )


def _filter_effective_edits(edits: DataFrame) -> DataFrame:
    return edits.where(col("edit_kind").isin(SET, DELETE))


def _is_edit_kind(kind: str) -> Column:
    return col("edit_kind") == kind


def _edit_sort_key() -> Column:
    return struct("edited_at", "edit_id")
