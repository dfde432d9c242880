"""Helpers for running streaming queries with checkpoints in the store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from searchlens.settings import Settings
from searchlens.sources.scans import create_stream_reader
from searchlens.sources.tables import CHECKPOINTS_DIR, Store


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table appended to by one stream and partitioned by the date column ``split_by``.

    Spark's file sink logs the files of each batch, which guarantees exactly-once writes.
    """

    name: str
    schema: str
    split_by: str

    def fill(
        self, stream: DataFrame, date: Column, store: Store, settings: Settings
    ) -> None:
        """Append the stream's new rows, partitioned by ``date``."""
        columns = StructType.fromDDL(self.schema).fieldNames()
        writer = stream.select(*columns, date.alias(self.split_by)).writeStream.format(
            "parquet"
        )
        writer = writer.partitionBy(self.split_by).option("path", store.path(self.name))
        # The table is never rewritten or expired, so the higher compression ratio is worthwhile.
        _run_stream(writer.option("compression", "zstd"), self.name, store, settings)

    def read(self, store: Store) -> DataFrame:
        return store.spark.read.schema(self._stored_schema).parquet(
            store.path(self.name)
        )

    def follow(self, store: Store, max_files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming source."""
        reader = create_stream_reader(
            store.spark, self._stored_schema, max_files_per_batch
        )
        return reader.parquet(store.path(self.name))

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {self.split_by} date"


def for_each_batch(
    stream: DataFrame,
    name: str,
    store: Store,
    settings: Settings,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID; restarts replay an uncommitted one."""

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if store.note(f"{name}.stream") not in (None, query_id):
            raise RuntimeError(
                f"{name} was filled under another checkpoint, and starting over would count its "
                "events twice; restore the checkpoint or use a new store"
            )
        store.set_note(f"{name}.stream", query_id)
        # Adaptive query execution may be disabled in the streaming query's cloned session.
        batch_df.sparkSession.conf.set("spark.sql.adaptive.enabled", "true")
        process_batch(batch_df, batch_id)

    _run_stream(stream.writeStream.foreachBatch(on_batch), name, store, settings)


def _run_stream(
    writer: DataStreamWriter, name: str, store: Store, settings: Settings
) -> None:
    """Run a streaming query from its checkpoint until it has caught up or is stopped."""
    if interval := settings.stream_interval:
        writer = writer.trigger(processingTime=f"{interval.total_seconds()} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    query = writer.option(
        "checkpointLocation", store.path(f"{CHECKPOINTS_DIR}/{name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
