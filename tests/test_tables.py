"""Tests that table writes are atomic and rewrite only the affected partitions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from searchlens import Period, Settings
from searchlens.session import CHECKPOINT_DIR
from searchlens.sources.batch_tables import BatchSpec, BatchTable
from searchlens.sources.literals import create_literal_df
from searchlens.sources.swaps import RETIRED_DIR
from searchlens.sources.tables import Store, TableSpec
from tests.comparing import collect_sorted_rows, count_rows_per_file
from tests.stopping import SimulatedCrash, stop_after_changing, stop_before_changing

SPEC = TableSpec("counts", "day date, name string, n bigint", "day", "month", ("name",))
JAN_1 = date(2025, 1, 1)
JAN_2 = date(2025, 1, 2)
FEB_1 = date(2025, 2, 1)
INITIAL_ROWS = [(JAN_1, "a", 1), (JAN_1, "a", 1), (JAN_2, None, 2), (FEB_1, "b", 3)]


@pytest.fixture
def store(spark, settings):
    return Store.of(spark, settings)


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SPEC.schema)


@pytest.fixture
def table(store, rows):
    return store.seeded(SPEC, rows(*INITIAL_ROWS))


def test_table_is_seeded_only_once(store, table, rows):
    assert collect_sorted_rows(store.seeded(SPEC, rows()).read()) == INITIAL_ROWS


def test_replacing_a_day_preserves_other_days_and_partitions(table, rows):
    february_file = max(count_rows_per_file(table.path))
    table.replace(rows((JAN_2, "c", 9)), [Period.of_days(JAN_2, JAN_2)])
    assert collect_sorted_rows(table.read()) == [
        *INITIAL_ROWS[:2],
        (JAN_2, "c", 9),
        INITIAL_ROWS[3],
    ]
    assert february_file in count_rows_per_file(table.path)


def test_replace_with_empty_input_clears_period(table, rows):
    table.replace(rows(), [Period.of_days(JAN_2, FEB_1)])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS[:2]


def test_reading_a_period_prunes_other_partitions(table):
    min(count_rows_per_file(table.path)).write_text(
        "made up for the test: no longer Parquet"
    )
    assert (
        collect_sorted_rows(table.read(Period.of_days(FEB_1, FEB_1)))
        == INITIAL_ROWS[3:]
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows((JAN_1, "x", 1)).withColumn("n", raise_error("name").cast("long"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.overwrite(failing_df)
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_overwrite_is_atomic_when_swap_is_interrupted(table, rows):
    new_rows = [(FEB_1, "new", 1)]
    for inject_crash, expected in (
        (stop_before_changing, INITIAL_ROWS),
        (stop_after_changing, new_rows),
    ):
        with inject_crash(SPEC), pytest.raises(SimulatedCrash):
            table.overwrite(rows(*new_rows))
        assert collect_sorted_rows(table.read()) == expected


def test_keyed_merges_match_null_keys(table, rows):
    table.insert_missing(rows((JAN_2, None, 7), (JAN_2, "new", 7)), ["name"])
    table.upsert(rows((JAN_1, "a", 8)), ["name"])
    assert collect_sorted_rows(table.read(), "name", "n") == [
        ("a", 8),
        ("b", 3),
        ("new", 7),
        (None, 2),
    ]


def test_batches_apply_exactly_once_across_retries_crashes_and_compaction(store, rows):
    def sum_by_key(entries_df):
        return entries_df.groupBy("day", "name").agg(F.sum("n").alias("n"))

    table = BatchTable(store, BatchSpec("sums", SPEC.schema, "day", merge=sum_by_key))
    table.add(rows(*INITIAL_ROWS), 0)
    second_batch_df = rows((JAN_1, "a", 10), (JAN_2, None, 20))
    with stop_after_changing(table.spec), pytest.raises(SimulatedCrash):
        table.add(second_batch_df, 1)
    assert table.add(second_batch_df, 1) == [Period.of_days(JAN_1, JAN_2)]
    with stop_before_changing(table.spec), pytest.raises(SimulatedCrash):
        table.fold()
    february_file = max(count_rows_per_file(table.path))
    table.fold()
    table.add(second_batch_df, 1)
    compacted_rows = [(JAN_1, "a", 12, 1), (JAN_2, None, 22, 1), (FEB_1, "b", 3, 0)]
    assert collect_sorted_rows(table.entries()) == compacted_rows
    assert february_file in count_rows_per_file(table.path)


def test_tables_are_plain_parquet_and_files_are_soft_deleted(spark, store, table, rows):
    table.delete(Period.of_days(JAN_1, date(2025, 1, 31)))
    store.saved("nested/empty", rows())
    store.set_note("hidden", "text")
    assert store.names() == ["counts", "nested/empty"]
    assert (
        collect_sorted_rows(spark.read.parquet(table.path).drop("month"))
        == INITIAL_ROWS[3:]
    )
    assert store.read("nested/empty").columns == ["day", "name", "n"]
    assert sum(count_rows_per_file(store.path(RETIRED_DIR)).values()) == 3


def test_default_store_uses_unique_path_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    roots = {Store.of(spark, Settings()).root for _ in range(2)}
    assert len(roots) == 2
    assert all(root.startswith(checkpoint_dir) for root in roots)
