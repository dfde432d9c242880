"""Merge-on-read tables that give each batch its own partition, so writes scale with batch size.

Tables are partitioned by day or month and then by ``batch``. Rows with the same key are merged
across batches on read, and periodic compaction (``fold``) replaces them with the merged rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from searchlens.periods import Period, merge_periods
from searchlens.sources.tables import Table, TableSpec

BATCH = "batch"


@dataclass(frozen=True)
class BatchSpec(TableSpec):
    """Table spec whose ``merge`` combines rows across batches. By default, all rows are kept."""

    merge: Callable[[DataFrame], DataFrame] | None = None


class BatchTable(Table):
    """A merge-on-read table partitioned by day or month and then by batch.

    Modify it only through ``add``, ``fold``, or ``delete`` of whole days or months.
    """

    spec: BatchSpec

    def add(self, df: DataFrame, batch_id: int | None = None) -> list[Period]:
        """Append a batch and return the days or months it has rows for.

        Partitions that already contain this ``batch_id`` or a later one are skipped, so replaying
        a batch after a restart is idempotent. Without an ID, each partition uses its next one.
        """
        fs = self.store.files
        with self.store.swaps.draft() as staging:
            self._writer(df).parquet(staging)
            self.store.swaps.recover(self.spec.name)
            partitions = fs.names_in(staging)
            for name in partitions:
                next_id = max(self._batches(name), default=-1) + 1
                if batch_id is None or batch_id >= next_id:
                    fs.move(
                        f"{staging}/{name}",
                        f"{self.path}/{name}/{BATCH}={batch_id or next_id}",
                    )
        return merge_periods(map(self._span, partitions))

    def entries(self, *periods: Period) -> DataFrame:
        """Return the unmerged rows for the given periods, including the ``batch`` column."""
        return self._scan(periods, f"{BATCH} bigint").select(
            *self._schema.fieldNames(), BATCH
        )

    def batch(self, batch_id: int, *periods: Period) -> DataFrame:
        """Return the rows of one batch, including any earlier batches compacted into it."""
        return self.entries(*periods).where(col(BATCH) == batch_id)

    def read(self, *periods: Period) -> DataFrame:
        unmerged = self.entries(*periods)
        return (self.spec.merge(unmerged) if self.spec.merge else unmerged).drop(BATCH)

    def fold(self) -> None:
        """Compact each day or month with multiple batches into one, keeping the latest batch ID."""
        batch_ids = {name: self._batches(name) for name in self._partitions()}
        to_compact = [name for name in batch_ids if len(batch_ids[name]) > 1]
        if not to_compact:
            return
        fs, swaps = self.store.files, self.store.swaps
        with swaps.draft() as merged_dir, swaps.draft() as staging:
            self._writer(
                self.read(*merge_periods(map(self._span, to_compact)))
            ).parquet(merged_dir)
            for name in to_compact:
                fs.make_folder(f"{merged_dir}/{name}")
                fs.move(
                    f"{merged_dir}/{name}",
                    f"{staging}/{name}/{BATCH}={max(batch_ids[name])}",
                )
                swaps.put(f"{staging}/{name}", f"{self.spec.name}/{name}")

    def _batches(self, partition: str) -> list[int]:
        names = self.store.files.names_in(f"{self.path}/{partition}")
        return [int(name.removeprefix(f"{BATCH}=")) for name in names]
