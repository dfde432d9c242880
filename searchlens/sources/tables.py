"""Storage layer for plain Parquet tables, partitioned by day or month and readable by any tool.

Spark handles writes, file listing and partition pruning. Partitions and whole tables are replaced
by swapping directories, so an interrupted write leaves either the old data or the new data. Each
table supports one writer at a time. As with any Parquet directory, a DataFrame must be reloaded
after the table changes.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, trunc, xxhash64
from pyspark.sql.types import DateType, StructType

from searchlens.functions.times import day_start, utc_date
from searchlens.operators.merges import find_missing_rows, union_all, upserted
from searchlens.periods import (
    DAY,
    Period,
    add_months,
    in_any_period,
    merge_periods,
    start_of_day,
)
from searchlens.session import new_checkpoint_path
from searchlens.settings import Settings
from searchlens.sources.files import HadoopFileSystem
from searchlens.sources.literals import create_literal_df
from searchlens.sources.swaps import SwapManager
from searchlens.sources.task_sizes import repartition_by_size

CHECKPOINTS_DIR = "checkpoints"

_METADATA_DIR = "_notes"
_SALT_COL = "piece_of_day"
_SALTS_PER_DAY = 8


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and storage layout.

    Attributes:
        name: The table's directory within the store.
        schema: The schema as a DDL string.
        time_column: Non-null date or timestamp column used to partition the table.
        unit: Partition granularity. Use ``month`` to avoid small files in tables that grow only
            with time rather than with traffic.
        order: Columns to sort by within each file, after ``time_column``.
        bulky: Whether an unsorted table holds long, repetitive strings, whose compressed size is a
            poor estimate of memory usage. If set, writes read their input twice, first to size it.
    """

    name: str
    schema: str
    time_column: str | None = None
    unit: Literal["day", "month"] = "day"
    order: tuple[str, ...] = ()
    bulky: bool = field(default=False, kw_only=True)


def with_shared_store(spark: SparkSession, settings: Settings) -> Settings:
    """Resolve ``store_dir`` so that multiple jobs share one store, even if none was configured."""
    return replace(settings, store_dir=Store.of(spark, settings).root)


class Store:
    """The root directory for a deployment's tables and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFileSystem(spark, self.root)
        self.swaps = SwapManager(self.files, self.root)

    @classmethod
    def of(cls, spark: SparkSession, settings: Settings) -> Store:
        return cls(spark, settings.store_dir or new_checkpoint_path(spark))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        self.swaps.recover(name)
        return self.files.exists(self.path(name))

    def table(self, spec: TableSpec) -> Table:
        return Table(self, spec)

    def seeded(self, spec: TableSpec, seed_df: DataFrame) -> Table:
        """Return the table, initializing it from ``seed_df`` if it does not exist."""
        table = self.table(spec)
        if not table.exists():
            table.overwrite(seed_df)
        return table

    def saved(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with the data and schema of ``df``, then read it back."""
        table = self.table(TableSpec(name, df.schema.toNullable().toDDL()))
        table.overwrite(df)
        return table.read()

    def names(self) -> list[str]:
        """List the tables in the store that contain at least one file."""
        return list(self._tables_below(""))

    def read(self, name: str) -> DataFrame:
        """Read a table with an inferred schema, including its partition columns."""
        return self.spark.read.parquet(self.path(name))

    def note(self, name: str) -> str | None:
        """Return a metadata value persisted between job runs, or None if it is not set."""
        name = f"{_METADATA_DIR}/{name}"
        return self.files.read_text(self.path(name)) if self.has(name) else None

    def set_note(self, name: str, text: str) -> None:
        if self.note(name) != text:
            with self.swaps.draft() as staging_path:
                self.files.write_text(staging_path, text)
                self.swaps.put(staging_path, f"{_METADATA_DIR}/{name}")

    def _tables_below(self, prefix: str) -> Iterator[str]:
        entries = self.files.names_in(self.path(prefix))
        if any("=" in entry or entry.startswith("part-") for entry in entries):
            yield prefix.rstrip("/")
            return
        for entry in entries:
            if entry != CHECKPOINTS_DIR and not self.files.is_file(
                self.path(prefix + entry)
            ):
                yield from self._tables_below(f"{prefix}{entry}/")


class Table:
    """A Parquet table. Writes may safely use DataFrames derived from the table itself.

    A daily table whose time column is a date is partitioned by that column. Other partitioned
    tables get a derived ``day`` or ``month`` partition column, which ``read`` omits.
    """

    def __init__(self, store: Store, spec: TableSpec) -> None:
        self.store = store
        self.spec = spec
        self.path = store.path(spec.name)
        self._schema = StructType.fromDDL(spec.schema)
        self._has_dates = (
            spec.time_column and self._schema[spec.time_column].dataType == DateType()
        )
        self._partition = (
            spec.time_column if self._has_dates and spec.unit == "day" else spec.unit
        )

    def exists(self) -> bool:
        return self.store.has(self.spec.name)

    def read(self, *periods: Period) -> DataFrame:
        """Read the rows in the given periods, or all rows if none are given."""
        return self._scan(periods).select(*self._schema.fieldNames())

    def overwrite(self, df: DataFrame) -> None:
        """Atomically overwrite the whole table with ``df``."""
        with self.store.swaps.draft() as staging_path:
            self._writer(df, whole=True).parquet(staging_path)
            self.store.swaps.recover(self.spec.name)
            self.store.swaps.put(staging_path, self.spec.name)

    def append(self, df: DataFrame) -> None:
        self.store.swaps.recover(self.spec.name)
        self._writer(df).mode("append").parquet(self.path)

    def replace(self, df: DataFrame | None, periods: Sequence[Period]) -> None:
        """Overwrite the given periods with ``df``, whose rows must fall within them.

        A period with no new rows is cleared. Each partition is replaced atomically, and partitions
        outside the periods are left untouched.
        """
        periods = merge_periods(periods)
        spans = {name: self._span(name) for name in self._partitions()}
        stale = {
            name: span
            for name, span in spans.items()
            if any(map(span.overlaps, periods))
        }
        partial_spans = [
            span for span in stale.values() if not any(p.covers(span) for p in periods)
        ]
        dfs = [] if df is None else [self._conform(df)]
        if partial_spans:
            dfs.append(
                self.read(*partial_spans).where(~in_any_period(periods, self._moment()))
            )
        with self.store.swaps.draft() as staging_path:
            if dfs:
                self._writer(union_all(dfs)).parquet(staging_path)
            for name in self.store.files.names_in(staging_path):
                self.store.swaps.put(
                    f"{staging_path}/{name}", f"{self.spec.name}/{name}"
                )
                stale.pop(name, None)
        for name in stale:
            self.store.swaps.retire(f"{self.spec.name}/{name}")

    def delete(self, period: Period) -> None:
        """Delete all rows in the given period."""
        self.replace(None, [period])

    def insert_missing(
        self, df: DataFrame, keys: Sequence[str], *periods: Period
    ) -> None:
        """Append rows whose keys are not yet in the table; ``periods`` limits the key lookup."""
        self.append(
            find_missing_rows(df, self.read(*periods), keys) if self.exists() else df
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``. Rewrites the whole table."""
        df = self._conform(df)
        self.overwrite(upserted(self.read(), df, keys) if self.exists() else df)

    def _scan(self, periods: Sequence[Period], *subpartitions: str) -> DataFrame:
        columns = [self.spec.schema]
        if self.spec.time_column not in (None, self._partition):
            columns.append(f"{self._partition} date")
        schema = ", ".join([*columns, *subpartitions])
        spark = self.store.spark
        if not self.exists():
            return create_literal_df(spark, [], schema)
        df = spark.read.schema(schema).parquet(self.path)
        if not periods:
            return df
        aligned = (replace(period, start=self._start_of(period)) for period in periods)
        partition_filter = reduce(
            operator.or_, (p.touches(self._partition) for p in aligned)
        )
        return df.where(partition_filter & in_any_period(periods, self._moment()))

    def _writer(self, df: DataFrame, whole: bool = False) -> DataFrameWriter:
        df = self._conform(df)
        if not self.spec.time_column:
            return df.write
        day = utc_date(self._moment())
        partition_col = self._partition
        df = df.withColumn(
            partition_col, day if self.spec.unit == "day" else trunc(day, "month")
        )
        if self.spec.order:
            # A full overwrite has enough partitions to use every core. When writing only a few,
            # rebalancing gives small partitions one file each and splits large ones across tasks.
            if whole:
                df = df.repartition(
                    self.store.spark.sparkContext.defaultParallelism, partition_col
                )
            else:
                df = df.hint("rebalance", partition_col)
            df = df.sortWithinPartitions(
                partition_col, self.spec.time_column, *self.spec.order
            )
        elif self.spec.bulky:
            df = repartition_by_size(df, partition_col)
        elif self.spec.unit == "day":
            # Each task sorts its output by day, and one compressed input split can hold gigabytes.
            # Rebalancing sizes the tasks, and salting lets it also divide one day within a split.
            salt = pmod(xxhash64(*df.columns), lit(_SALTS_PER_DAY))
            df = (
                df.withColumn(_SALT_COL, salt)
                .hint("rebalance", partition_col, _SALT_COL)
                .drop(_SALT_COL)
            )
        return df.write.partitionBy(partition_col)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.fieldNames()).to(self._schema)

    def _partitions(self) -> list[str]:
        return self.store.files.names_in(self.path) if self.exists() else []

    def _moment(self) -> Column:
        """Return the time column as a timestamp, converting dates to midnight."""
        return (
            day_start(self.spec.time_column)
            if self._has_dates
            else col(self.spec.time_column)
        )

    def _start_of(self, period: Period) -> datetime:
        day = period.first_day
        return start_of_day(day if self.spec.unit == "day" else day.replace(day=1))

    def _span(self, partition: str) -> Period:
        start = start_of_day(date.fromisoformat(partition.rpartition("=")[2]))
        return Period(
            start, start + DAY if self.spec.unit == "day" else add_months(start, 1)
        )
