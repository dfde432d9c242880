"""Self-check result summaries. A run consists of all results with one ``test_suite_run_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, unix_micros, when

from searchlens.functions.exact import percent
from searchlens.functions.times import utc_date
from searchlens.periods import Period

ALL_PASSED = "ALL_PASSED"
HAS_FAILURES = "HAS_FAILURES"


def summarize_runs(results: DataFrame) -> DataFrame:
    """Summarize each run's time range, counts and status. A null ``passed`` counts as failed."""
    runs = results.groupBy(col("test_suite_run_id").alias("suite_run_id")).agg(
        F.min("executed_at").alias("started_at"),
        F.max("executed_at").alias("completed_at"),
        count("*").alias("total_tests"),
        count_if("passed").alias("passed_tests"),
    )
    failed_count = col("total_tests") - col("passed_tests")
    return runs.withColumns(
        {
            "failed_tests": failed_count,
            "pass_rate_pct": percent("passed_tests", "total_tests", 1),
            "overall_status": when(failed_count == 0, ALL_PASSED).otherwise(
                HAS_FAILURES
            ),
        }
    )


def get_latest_run(results: DataFrame) -> Column:
    """Return a scalar subquery for the most recently started run (null if there are no runs).

    The value is a struct of ``started_at``, ``run_id`` and the ``total``, ``passed`` and
    ``failed`` counts. Unlike in ``summarize_runs``, a null result is neither passed nor failed.
    """
    runs = results.groupBy(col("test_suite_run_id").alias("run_id")).agg(
        F.min("executed_at").alias("started_at"),
        count("*").alias("total"),
        count_if("passed").alias("passed"),
        count_if(~col("passed")).alias("failed"),
    )
    return runs.agg(
        F.max(struct("started_at", "run_id", "total", "passed", "failed"))
    ).scalar()


def get_latest_failures(results: DataFrame) -> DataFrame:
    """Return the failed checks from the most recently started run."""
    in_latest_run = col("test_suite_run_id") == get_latest_run(results)["run_id"]
    return results.where(in_latest_run & ~col("passed")).select(
        "test_run_id",
        "test_category",
        "test_id",
        "test_name",
        "test_description",
        "expected_result",
        "actual_result",
        "execution_time_ms",
        "executed_at",
    )


def check_trend(runs: DataFrame, period: Period) -> DataFrame:
    """Compute daily pass rates and durations for ``summarize_runs`` rows starting in the period."""
    duration_sec = (unix_micros("completed_at") - unix_micros("started_at")) / 1e6
    return (
        runs.where(period.contains("started_at"))
        .groupBy(utc_date("started_at").alias("test_date"))
        .agg(
            count("*").alias("runs_per_day"),
            avg("pass_rate_pct").alias("avg_pass_rate"),
            F.min("pass_rate_pct").alias("min_pass_rate"),
            count_if(col("overall_status") == HAS_FAILURES).alias("failed_runs"),
            avg(duration_sec).alias("avg_duration_sec"),
        )
    )
