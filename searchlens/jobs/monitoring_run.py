"""The one entry point to call every few minutes, from cron or any other scheduler."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from searchlens.functions.times import utc_date
from searchlens.jobs import (
    alerts,
    configuration,
    notifications,
    publishing,
    rollups,
    self_checks,
)
from searchlens.jobs.due_alerts import check_due_alerts
from searchlens.jobs.index_log import log_index_snapshots
from searchlens.operators.traffic import NIGHTLY_ROLLUP_TIME
from searchlens.periods import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    WEEK,
    floor_timestamp,
    start_of_day,
)
from searchlens.plans.health import health_checks
from searchlens.session import map_concurrently, summarize_error
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.literals import create_literal_df
from searchlens.sources.tables import Store, TableSpec, with_shared_store
from searchlens.streaming import alerts as stream_alerts
from searchlens.streaming import folding, ingest, metrics, sla_audit, totals
from searchlens.views import register_tables, register_views

__all__ = ["scheduled_monitoring_run"]

log = logging.getLogger(__name__)

DONE = "DONE"
FAILED = "FAILED"
BLOCKED = "BLOCKED"
NOT_DUE = "NOT_DUE"

TASK_LOG = TableSpec(
    "task_log",
    "run_as_of timestamp, task string, due_at timestamp, status string, error string",
    time_column="run_as_of",
    unit="month",
)

_COMPLETED = "completed_tasks"

Schedule = Callable[[datetime], datetime]


def every(interval: timedelta, at: timedelta = timedelta(0)) -> Schedule:
    """Due once per interval, ``at`` after its start. A schedule gives the latest due time."""
    return lambda as_of: floor_timestamp(as_of - at, interval) + at


def weekly(at: timedelta) -> Schedule:
    """Due ``at`` after the start of each Monday. Fixed steps count from a Thursday."""
    return every(WEEK, 4 * DAY + at)


def monthly(at: timedelta) -> Schedule:
    """Due ``at`` after the start of each month."""
    return lambda as_of: start_of_day((as_of - at).date().replace(day=1)) + at


@dataclass(frozen=True)
class Turn:
    """One task's turn: when it fell due, and the due time that it last completed, if any."""

    spark: SparkSession
    data_dir: str
    settings: Settings
    due_at: datetime
    completed: datetime | None

    def call(self, job: Callable[..., object], **options: object) -> None:
        job(self.spark, self.data_dir, self.settings, **options)


@dataclass(frozen=True)
class Task:
    """A job, when it is due, and the tasks whose failure leaves it nothing right to work on."""

    name: str
    schedule: Schedule
    work: Callable[[Turn], None]
    needs: tuple[str, ...] = ()


def _make_task(job: Callable[..., object], schedule: Schedule, *needs: str) -> Task:
    return Task(job.__name__, schedule, partial(Turn.call, job=job), needs)


def _get_backfill_range(turn: Turn) -> tuple[date, date]:
    """The first and last day that the nightly runs since the last completed one cover."""
    last_day = (turn.due_at - DAY).date()
    first_day = (
        turn.completed.date() if turn.completed else _get_earliest_log_date(turn)
    )
    return min(first_day or last_day, last_day), last_day


def _get_earliest_log_date(turn: Turn) -> date | None:
    """Going back any further would empty stored days whose events have left the log."""
    feeds = Feeds(turn.spark, turn.data_dir, turn.settings)
    return (
        feeds.request_times(turn.settings.monitored).agg(F.min(utc_date())).first()[0]
    )


def _make_nightly_task(job: Callable[..., object], *needs: str) -> Task:
    def work(turn: Turn) -> None:
        first_day, last_day = _get_backfill_range(turn)
        turn.call(job, day=last_day, first_day=first_day)

    return Task(job.__name__, _NIGHTLY, work, needs)


def _check_health(turn: Turn) -> None:
    """The stream has consumed what had arrived when its last completed turn fell due."""
    store = Store.of(turn.spark, turn.settings)
    ingested = _read_completed_tasks(store).get(
        _INGEST_TASK, turn.settings.monitoring_start
    )
    checks = health_checks(turn.spark, turn.data_dir, turn.settings, ingested)
    store.saved(alerts.HEALTH_CHECKS, checks)


def _check_alerts(turn: Turn) -> None:
    settings = replace(turn.settings, as_of=turn.due_at)
    check_due_alerts(
        turn.spark, turn.data_dir, settings, checked_through=turn.completed
    )


def _file_reports(turn: Turn) -> None:
    """Every report that has fallen due since the last, each as of its own due time."""
    results = Feeds(turn.spark, turn.data_dir, turn.settings).read("check_results")
    due_at = turn.due_at
    while due_at > (turn.completed or turn.due_at - MICROSECOND):
        then = replace(turn.settings, as_of=due_at)
        known = results.where(then.history.contains("executed_at"))
        publishing.executive_report(
            turn.spark, turn.data_dir, then.using(check_results=known)
        )
        due_at -= WEEK


_EVERY_FIVE_MINUTES = every(5 * MINUTE)
_HOURLY = every(HOUR)
_NIGHTLY = every(DAY, NIGHTLY_ROLLUP_TIME)
_INGEST_TASK = ingest.stream_request_ingest.__name__
_PRICES_TASK = configuration.refresh_prices.__name__

# A stage starts when the one before has ended. Its tasks run side by side and share no table.
STAGES: Sequence[Sequence[Task]] = (
    (
        _make_task(ingest.stream_request_ingest, every(MINUTE)),
        _make_task(sla_audit.stream_sla_change_audit, _EVERY_FIVE_MINUTES),
        _make_task(log_index_snapshots, _EVERY_FIVE_MINUTES),
        _make_task(configuration.sla_edits_merge, _EVERY_FIVE_MINUTES),
        _make_task(configuration.refresh_prices, _EVERY_FIVE_MINUTES),
        _make_task(rollups.rollup_retention_purge, monthly(3 * HOUR)),
    ),
    (
        _make_task(
            metrics.stream_daily_service_summary, _EVERY_FIVE_MINUTES, _INGEST_TASK
        ),
        _make_task(totals.stream_daily_user_rollup, _EVERY_FIVE_MINUTES, _INGEST_TASK),
        _make_task(
            totals.stream_hourly_service_rollup, _EVERY_FIVE_MINUTES, _INGEST_TASK
        ),
        _make_task(totals.stream_alert_check, _EVERY_FIVE_MINUTES, _INGEST_TASK),
        _make_task(stream_alerts.stream_alert_state, _EVERY_FIVE_MINUTES, _INGEST_TASK),
        _make_task(stream_alerts.stream_p95_alerts, _EVERY_FIVE_MINUTES, _INGEST_TASK),
        _make_task(
            stream_alerts.stream_abuse_alerts, _EVERY_FIVE_MINUTES, _INGEST_TASK
        ),
        _make_task(
            notifications.alert_cooldown_outbox, _EVERY_FIVE_MINUTES, _INGEST_TASK
        ),
        _make_nightly_task(rollups.nightly_user_rollup, _INGEST_TASK),
        _make_nightly_task(rollups.nightly_priced_rollup, _INGEST_TASK, _PRICES_TASK),
    ),
    (
        _make_task(self_checks.validation_suite_run, _HOURLY),
        Task("monitoring_health", _HOURLY, _check_health),
    ),
    (
        Task("check_due_alerts", every(MINUTE), _check_alerts),
        Task("executive_report", weekly(8 * HOUR), _file_reports, (_INGEST_TASK,)),
        _make_task(folding.fold_batches, _NIGHTLY),
    ),
)


def scheduled_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    stages: Sequence[Sequence[Task]] = STAGES,
    views: bool = True,
) -> DataFrame:
    """Run every job and alert that is due at ``as_of``, register the views, and return the log.

    The first run creates the tables. A task is due until it has completed, so after a stop or a
    failure the next run picks it up: streams resume from their checkpoints, the nightly rollups
    cover all missed days at once, every alert replays its missed checks, and missed reports are
    filed under their own dates.

    Unless ``views`` is off, the session then has a view of each stored table and each report.
    """
    settings = with_shared_store(spark, settings)
    store = Store.of(spark, settings)
    outcomes: dict[str, tuple[datetime, str, str | None]] = {}

    def attempt(task: Task, live: Settings, completed: dict[str, datetime]) -> tuple:
        due_at = task.schedule(settings.as_of)
        last = completed.get(task.name)
        if last and last >= due_at:
            return due_at, NOT_DUE, None
        if unmet := [
            name for name in task.needs if outcomes[name][1] in (FAILED, BLOCKED)
        ]:
            return due_at, BLOCKED, f"needs {', '.join(unmet)}"
        try:
            task.work(Turn(spark, data_dir, live, due_at, last))
        except Exception as failure:
            log.exception("task %s failed", task.name)
            return due_at, FAILED, summarize_error(failure)
        return due_at, DONE, None

    # The first stage builds the stored tables from the feeds; the later ones read those tables.
    live = settings
    for stage in stages:
        completed = _read_completed_tasks(store)
        results = map_concurrently(
            spark, partial(attempt, live=live, completed=completed), stage
        )
        outcomes.update(zip((task.name for task in stage), results))
        completed |= {
            name: at for name, (at, status, _) in outcomes.items() if status == DONE
        }
        store.set_note(_COMPLETED, json.dumps(completed, default=datetime.isoformat))
        ingested = outcomes.get(_INGEST_TASK, (None, FAILED))[1] in (DONE, NOT_DUE)
        live = _with_stored_tables(spark, data_dir, settings, ingested)

    rows = [(settings.as_of, name, *outcome) for name, outcome in outcomes.items()]
    entries = create_literal_df(spark, rows, TASK_LOG.schema)
    store.table(TASK_LOG).append(entries)
    if views:
        register_tables(store)
        register_views(spark, data_dir, live)
    return entries


def _read_completed_tasks(store: Store) -> dict[str, datetime]:
    """The due time that each task has last completed."""
    noted = json.loads(store.note(_COMPLETED) or "{}")
    return {name: datetime.fromisoformat(at) for name, at in noted.items()}


def _with_stored_tables(
    spark: SparkSession, data_dir: str, settings: Settings, ingested: bool
) -> Settings:
    """Settings that read the tables kept by earlier tasks in place of the feeds they began as."""
    store = Store.of(spark, settings)
    kept = {
        "pricing": store.table(configuration.PRICING),
        "slas": store.table(configuration.SLAS),
        "rollup_archive": store.table(rollups.USER_DAILY),
        "check_results": store.table(self_checks.CHECK_RESULTS),
    }
    frames = {feed: table.read() for feed, table in kept.items() if table.exists()}
    if "check_results" in frames:
        earlier_runs = Feeds(spark, data_dir, settings).read("check_results")
        frames["check_results"] = frames["check_results"].unionByName(earlier_runs)
    if ingested:
        frames["requests"] = ingest.REQUEST_TABLE.read(store)
    return settings.using(**frames)
