"""SparkSession setup and job utilities for checkpointing, caching and concurrency."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR = "spark.checkpoint.dir"
CONCURRENT_JOBS = 6

_SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the legacy INT96 default, this encoding has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("searchlens")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_CONFIG, **(config or {})}).getOrCreate()
    if _is_local(spark):
        local_defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            # Distributed partition discovery has no benefit in local mode.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
        }
        for key, value in local_defaults.items():
            spark.conf.set(key, spark.conf.get(key, None) or value)
    return spark


def new_checkpoint_path(spark: SparkSession) -> str:
    """Return a unique path under the session's checkpoint directory, without creating it."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} or Settings.store_dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="searchlens-"))
        root = context.getCheckpointDir()
    return f"{root.rstrip('/')}/searchlens-{uuid.uuid4().hex}"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions, and unpersist it on exit.

    Partitions lost to an executor failure are recomputed.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def summarize_error(error: Exception) -> str:
    """Return a one-line summary of an exception for a status table."""
    return f"{type(error).__name__}: {next(iter(str(error).strip().splitlines()), '')}"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
