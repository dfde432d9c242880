"""File stream reader that does not skip files with old modification times."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader


def create_stream_reader(
    spark: SparkSession, schema: str, max_files: int | None
) -> DataStreamReader:
    """Create a file stream reader that processes up to ``max_files`` per micro-batch.

    ``maxFileAge`` is increased because by default Spark ignores a new file whose modification
    time is more than a week older than the latest file's.
    """
    reader = spark.readStream.schema(schema).options(
        timeZone="UTC", maxFileAge="36500d"
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
