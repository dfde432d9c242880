"""Run the hourly data quality checks and store their results."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, expr

from searchlens.functions.times import utc_week
from searchlens.jobs.rollups import get_expired_period
from searchlens.operators.check_runs import summarize_runs
from searchlens.operators.log_quality import check_key_presence
from searchlens.operators.slas import SEVERITIES
from searchlens.periods import Period
from searchlens.session import map_concurrently, summarize_error
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.literals import create_literal_df
from searchlens.sources.schemas import FEED_SCHEMAS
from searchlens.sources.tables import Store, TableSpec

__all__ = ["validation_suite_run", "check_run_summary"]

log = logging.getLogger(__name__)

RUNNING = "RUNNING"

CHECK_RESULTS = TableSpec(
    "check_results", FEED_SCHEMAS["check_results"], "executed_at", "month"
)
CHECK_RUNS = TableSpec(
    "check_runs",
    """suite_run_id string, started_at timestamp, completed_at timestamp, total_tests bigint,
    passed_tests bigint, failed_tests bigint, pass_rate_pct double, overall_status string""",
)


@dataclass(frozen=True)
class Check:
    """An assertion that a count is positive, or zero if ``expects_none`` is set."""

    name: str
    description: str
    expects_none: bool = False


@dataclass(frozen=True)
class Probe:
    """Checks that share one query. ``counts`` returns one row with a column named for each check."""

    category: str
    counts: Callable[[Feeds], DataFrame]
    checks: tuple[Check, ...]


def _collect_ingest_counts(feeds: Feeds) -> DataFrame:
    settings = feeds.settings
    raw_counts = check_key_presence(
        feeds.events(settings.recent), settings.log_format
    ).agg(
        F.count("*").alias("events_flowing"),
        count_if("is_request").alias("requests_present"),
        expr("count_if(is_request AND has_service AND has_latency)").alias(
            "key_fields_present"
        ),
    )
    parsed_count = feeds.requests(settings.recent).agg(F.count("*")).scalar()
    return raw_counts.withColumn(
        "counts_reconcile", col("requests_present") - parsed_count
    )


def _collect_sla_counts(feeds: Feeds) -> DataFrame:
    return feeds.read("slas").agg(
        F.count("*").alias("slas_defined"),
        count_if(~col("severity").isin(*SEVERITIES)).alias("severities_valid"),
    )


def _collect_price_counts(feeds: Feeds) -> DataFrame:
    return feeds.read("pricing").agg(F.count("*").alias("prices_defined"))


def _collect_trend_counts(feeds: Feeds) -> DataFrame:
    requests = feeds.request_times(feeds.settings.last_months(3))
    return requests.agg(count_distinct(utc_week()).alias("trend_has_weeks"))


def _collect_retention_counts(feeds: Feeds) -> DataFrame:
    is_expired = get_expired_period(feeds.settings).touches("metric_date")
    return (
        feeds.read("rollup_archive")
        .where(is_expired)
        .agg(F.count("*").alias("retention_kept"))
    )


STANDARD_PROBES = (
    Probe(
        "INTAKE",
        _collect_ingest_counts,
        (
            Check("events_flowing", "The log has recent events"),
            Check("requests_present", "Some recent events are searches"),
            Check(
                "key_fields_present",
                "Some recent searches name their service and latency",
            ),
            Check(
                "counts_reconcile",
                "Parsing loses and invents no search",
                expects_none=True,
            ),
        ),
    ),
    Probe(
        "SETTINGS",
        _collect_sla_counts,
        (
            Check("slas_defined", "There are targets"),
            Check(
                "severities_valid",
                "No target has an unknown severity",
                expects_none=True,
            ),
        ),
    ),
    Probe(
        "SETTINGS",
        _collect_price_counts,
        (Check("prices_defined", "There are prices"),),
    ),
    Probe(
        "HISTORY",
        _collect_trend_counts,
        (Check("trend_has_weeks", "There are weeks with traffic"),),
    ),
    Probe(
        "HISTORY",
        _collect_retention_counts,
        (
            Check(
                "retention_kept",
                "The long-term table holds no expired day",
                expects_none=True,
            ),
        ),
    ),
)


def validation_suite_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    probes: Sequence[Probe] = STANDARD_PROBES,
) -> DataFrame:
    """Run the validation suite, record each result and the overall status, and return the results.

    The run is recorded as RUNNING first, so an interrupted run stays visible. If a probe raises,
    its checks are marked as failed and the other probes still run.
    """
    feeds = Feeds(spark, data_dir, settings)
    store = Store.of(spark, settings)
    results_table = store.table(CHECK_RESULTS)
    runs_table = store.table(CHECK_RUNS)
    run_id = uuid.uuid4().hex
    running_row = (run_id, settings.as_of, None, None, None, None, None, RUNNING)
    runs_table.append(create_literal_df(spark, [running_row], CHECK_RUNS.schema))

    probe_results = map_concurrently(
        spark, lambda probe: _run_probe(probe, feeds, run_id), probes
    )
    results = create_literal_df(
        spark, chain.from_iterable(probe_results), CHECK_RESULTS.schema
    )
    results_table.append(results)
    runs_table.upsert(summarize_runs(results), ["suite_run_id"])

    status = (
        runs_table.read()
        .where(col("suite_run_id") == run_id)
        .select("overall_status")
        .scalar()
    )
    return (
        results_table.read(Period.at(settings.as_of))
        .where(col("test_suite_run_id") == run_id)
        .select(
            "test_name",
            col("actual_result").cast("long").alias("observed"),
            "passed",
            status.alias("overall_status"),
            col("test_suite_run_id").alias("suite_run_id"),
        )
    )


def check_run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert a summary of each run in the ``check_results`` feed and return the runs table."""
    runs_table = Store.of(spark, settings).table(CHECK_RUNS)
    results = Feeds(spark, data_dir, settings).read("check_results")
    runs_table.upsert(summarize_runs(results), ["suite_run_id"])
    return runs_table.read()


def _run_probe(probe: Probe, feeds: Feeds, run_id: str) -> list[tuple]:
    """Run a probe and return one ``CHECK_RESULTS`` row per check."""
    start_time = time.perf_counter()
    try:
        row = probe.counts(feeds).first()
        counts, error = {check: row[check.name] for check in probe.checks}, None
    except Exception as exc:
        log.exception(
            "%s could not be checked", ", ".join(check.name for check in probe.checks)
        )
        counts, error = dict.fromkeys(probe.checks), summarize_error(exc)
    elapsed_ms = int((time.perf_counter() - start_time) * 1000)
    return [
        (
            f"{run_id}-{check.name}",
            run_id,
            probe.category,
            f"{probe.category}.{check.name}",
            check.name,
            check.description,
            "0" if check.expects_none else ">0",
            count,
            count is not None and (count == 0 if check.expects_none else count > 0),
            elapsed_ms,
            error,
            feeds.settings.as_of,
            feeds.settings.run_by,
        )
        for check, count in counts.items()
    ]
