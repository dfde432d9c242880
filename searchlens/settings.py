"""Run configuration, excluding the input data directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from searchlens.periods import DAY, MINUTE, WEEK, Period, Ticks, as_utc


@dataclass(frozen=True)
class LogFormat:
    """Naming conventions the collector uses in the event log's JSON payloads."""

    key_prefix: str = "ai.obs."
    request_event: str = "SEARCH_REQUEST"


@dataclass(frozen=True)
class Settings:
    """Reference time, resource names and storage paths for a run.

    Relative periods such as "last week" and "yesterday" are derived from ``as_of``, never from the
    system clock, so any past run is reproducible.

    Attributes:
        as_of: Reference timestamp that the run reports on.
        monitoring_start: When monitoring began; alert checks and backfills start here.
        lookback: Lookback window for the standard request reports.
        settle_time: Grace period for late-arriving events, excluded from the ``settled`` period.
        log_format: Key prefix and event name used in the event log.
        warehouse: Warehouse that the monitoring jobs run on.
        database: Database that holds the monitoring data.
        admin_roles: Roles with access to all tenants and full query text.
        readonly_roles: Roles that see a redacted prefix of the query text.
        masked_for: Audience for which query text is masked on read, if any.
        run_by: User recorded with self-check results.
        store_dir: Directory for output tables and streaming checkpoints. If unset, each run
            starts in a new, empty directory under the session's checkpoint directory.
        feed_format: File format and extension of the feeds in the data directory.
        overrides: DataFrames that replace the feeds of the same name. The ``requests`` key
            supplies an already parsed request table, which avoids parsing the log again.
        max_files_per_batch: Maximum files per micro-batch, which bounds the work lost when a
            stream is interrupted.
        stream_interval: Trigger interval for a long-running stream. If unset, a stream processes
            the available data and stops. ``as_of`` stays fixed while it runs.
    """

    as_of: datetime = datetime(2025, 11, 5, 15)
    monitoring_start: datetime = datetime(2025, 9, 24)
    lookback: timedelta = WEEK
    settle_time: timedelta = 3 * MINUTE
    log_format: LogFormat = LogFormat()
    warehouse: str = "monitor_wh"
    database: str = "telemetry_db"
    admin_roles: tuple[str, ...] = ("obs_admin",)
    readonly_roles: tuple[str, ...] = ("obs_readonly",)
    masked_for: str | None = None
    run_by: str = "searchlens"
    store_dir: str | None = None
    feed_format: str = "parquet"
    overrides: Mapping[str, DataFrame] = field(default_factory=dict)
    max_files_per_batch: int | None = 10_000
    stream_interval: timedelta | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_utc(self.as_of))
        object.__setattr__(self, "monitoring_start", as_utc(self.monitoring_start))

    @property
    def yesterday(self) -> date:
        return (self.as_of - DAY).date()

    @property
    def recent(self) -> Period:
        """The lookback period used by the standard request reports."""
        return self.last(self.lookback)

    @property
    def settled(self) -> Period:
        """The lookback period minus the trailing grace period, whose events may still arrive."""
        return Period(self.recent.start, self.recent.end - self.settle_time)

    @property
    def history(self) -> Period:
        return Period.through(self.as_of)

    @property
    def monitored(self) -> Period:
        """The period from ``monitoring_start`` through ``as_of``."""
        return Period(self.monitoring_start, self.history.end)

    def last(self, duration: timedelta) -> Period:
        return Period.last(self.as_of, duration)

    def last_months(self, months: int) -> Period:
        return Period.last_months(self.as_of, months)

    def ticks(self, interval: timedelta) -> Ticks:
        """Return alert check times at ``interval`` from ``monitoring_start`` through ``as_of``."""
        return Ticks(self.monitoring_start, self.as_of, interval)

    def using(self, **overrides: DataFrame) -> Settings:
        """Return a copy in which the given DataFrames override the feeds of the same name."""
        return replace(self, overrides={**self.overrides, **overrides})


DEFAULTS = Settings()
