"""Helpers for comparing Spark results with DuckDB results or hand-written expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from searchlens.catalog import get_reference_sql
from searchlens.sources.schemas import FEED_SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in a deterministic order, with timestamps as naive UTC datetimes."""
    return _table_to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``collect_sorted_rows``, with nulls last."""
    return sorted(rows, key=_sort_key)


def collect_single_row(df: DataFrame) -> dict:
    (row,) = collect_records(df)
    return row


def collect_as_map(df: DataFrame, key_col: str, value_col: str) -> dict:
    """Collect two columns into a dict, asserting that the keys are unique."""
    rows = collect_sorted_rows(df, key_col, value_col)
    assert len(dict(rows)) == len(rows), f"{key_col} repeats"
    return dict(rows)


def collect_records(df: DataFrame) -> list[dict]:
    return [dict(zip(df.columns, row)) for row in collect_sorted_rows(df)]


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_per_file(directory: str) -> dict[Path, int]:
    """Return the row count of each Parquet part file under a directory."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("part-*.parquet")
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the feeds in a data directory."""
    with duckdb.connect() as conn:
        for feed in FEED_SCHEMAS:
            path = Path(data_dir) / f"{feed}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            if path.exists():
                conn.execute(f"CREATE VIEW {feed} AS FROM '{files}'")
        return conn.sql(sql).to_arrow_table()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _table_to_sorted_rows(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> int:
    """Assert that a DataFrame matches its reference SQL query and return the row count."""
    expected = run_sql(get_reference_sql(name), data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(df), _table_to_sorted_rows(expected))
    return expected.num_rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that two lists match row by row, within a small floating-point tolerance."""
    for i, (actual_row, expected_row) in enumerate(zip(actual, expected)):
        assert _is_close(
            actual_row, expected_row
        ), f"row {i}: {actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _table_to_sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sort_rows(zip(*columns))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    def value_sort_key(value: object) -> tuple:
        if value is None:
            return (1,)
        if isinstance(value, float):
            return (0, float(f"{value:.9g}"))
        return (0, repr(value) if isinstance(value, list) else value)

    return tuple(map(value_sort_key, row))


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted and type(got) is type(wanted)
