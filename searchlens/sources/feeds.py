"""Read input feeds from a data directory using their declared schemas."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from searchlens.functions.times import EVENT_TIME
from searchlens.operators.privacy import mask_text
from searchlens.operators.requests import (
    ALL_FIELDS,
    QUERY,
    parse_requests,
    with_defaults,
)
from searchlens.operators.slas import DEFAULT_SLAS
from searchlens.periods import DAY, Period, in_any_period
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.files import HadoopFileSystem
from searchlens.sources.literals import create_literal_df
from searchlens.sources.scans import create_stream_reader
from searchlens.sources.schemas import FEED_SCHEMAS

EVENT_LOG = "raw_events"
REQUESTS = "requests"
EVENT_DATE = "event_date"

# A new deployment may omit these feeds. It then starts with no history and the default SLA targets.
OPTIONAL_FEEDS = ("rollup_archive", "check_results", "slas")


class Feeds:
    """Reader for feeds, each a file or directory named ``<feed>.<format>`` in ``data_dir``.

    Each instance reuses its DataFrames, so reading a feed again does not repeat the file listing.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.settings = settings
        self._scans = dict(settings.overrides)

    def read(self, name: str) -> DataFrame:
        """Return all rows of a feed."""
        if name not in self._scans:
            self._scans.setdefault(name, self._scan(name))
        return self._scans[name]

    def read_stream(self, name: str) -> DataFrame:
        """Read a feed as a stream that picks up newly added files."""
        path = self._path(name)
        if self._files.is_file(path):
            # The file stream source requires a directory or glob, so wrap a single file in a glob.
            parent_dir, _, file_name = path.rpartition("/")
            path = f"{parent_dir}/{{{file_name}}}"
        reader = create_stream_reader(
            self.spark, FEED_SCHEMAS[name], self.settings.max_files_per_batch
        )
        return reader.format(self.settings.feed_format).load(path)

    def events(self, *periods: Period) -> DataFrame:
        """Return raw events of all types, filtered by event time if periods are given."""
        return filter_by_periods(self.read(EVENT_LOG), *periods)

    def arrivals(self, period: Period) -> DataFrame:
        """Return raw events of all types whose arrival time is in the period."""
        return self.read(EVENT_LOG).where(period.contains("arrived_at"))

    def requests(
        self, *periods: Period, fields: Sequence[str] = ALL_FIELDS
    ) -> DataFrame:
        """Return the periods' parsed requests with at least ``fields``; missing values are null."""
        if REQUESTS in self.settings.overrides:
            requests = filter_by_periods(self.settings.overrides[REQUESTS], *periods)
        else:
            requests = parse_requests(
                self.events(*periods), self.settings.log_format, fields
            )
        audience = self.settings.masked_for
        return (
            mask_text(requests, audience) if audience and QUERY in fields else requests
        )

    def filled_requests(
        self, *periods: Period, fields: Sequence[str] = ALL_FIELDS
    ) -> DataFrame:
        """Return the periods' parsed requests, with defaults for missing core fields."""
        return with_defaults(self.requests(*periods, fields=fields))

    def recent_requests(self, *fields: str) -> DataFrame:
        """Return requests in the standard lookback window, with defaults applied."""
        return self.filled_requests(self.settings.recent, fields=fields or ALL_FIELDS)

    def request_times(self, *periods: Period) -> DataFrame:
        """Return only the periods' request timestamps, which avoids parsing the JSON payloads."""
        return self.requests(*periods, fields=())

    def newest_request_times(self, since: datetime | None = None) -> DataFrame:
        """Return request timestamps that include the latest one at ``as_of``.

        If ``since`` is given, they include the latest one at any time from then through ``as_of``.
        The preceding day is checked first, and the full history is scanned only if it is empty.
        """
        history = self.settings.history
        day_before = Period.last(since or self.settings.as_of, DAY)
        if self.request_times(day_before).isEmpty():
            return self.request_times(history)
        return self.request_times(Period(day_before.start, history.end))

    def request_stream(self, *fields: str) -> DataFrame:
        """Stream the given request fields from the event log; missing values are null."""
        return parse_requests(
            self.read_stream(EVENT_LOG), self.settings.log_format, fields
        )

    def usage(self, period: Period) -> DataFrame:
        """Return daily billing records dated within the period."""
        return self.read("usage_daily").where(period.contains("usage_date"))

    def serving(self, period: Period) -> DataFrame:
        """Return hourly serving charges that start within the period."""
        return self.read("serving_hourly").where(period.contains("start_time"))

    def own_metering(self, period: Period) -> DataFrame:
        """Return the monitoring warehouse's compute credit usage for the period."""
        metering = self.read("metering").where(period.contains("start_time"))
        return metering.where(metering["warehouse_name"] == self.settings.warehouse)

    def snapshots(self) -> DataFrame:
        """Return index snapshots taken at or before ``as_of``."""
        return self.read("freshness_log").where(
            self.settings.history.contains("check_timestamp")
        )

    def _scan(self, name: str) -> DataFrame:
        if name in OPTIONAL_FEEDS and self._is_left_out(name):
            start_ts = self.settings.monitoring_start
            rows = (
                [(*sla, start_ts, start_ts) for sla in DEFAULT_SLAS]
                if name == "slas"
                else []
            )
            return create_literal_df(self.spark, rows, FEED_SCHEMAS[name])
        reader = self.spark.read.schema(FEED_SCHEMAS[name]).option("timeZone", "UTC")
        return reader.format(self.settings.feed_format).load(self._path(name))

    def _is_left_out(self, name: str) -> bool:
        return not self._files.exists(self._path(name)) and self._files.exists(
            self.data_dir
        )

    @cached_property
    def _files(self) -> HadoopFileSystem:
        return HadoopFileSystem(self.spark, self.data_dir)

    def _path(self, name: str) -> str:
        return f"{self.data_dir.rstrip('/')}/{name}.{self.settings.feed_format}"


def filter_by_periods(events: DataFrame, *periods: Period) -> DataFrame:
    """Filter events to the given periods, with partition pruning if partitioned by date."""
    if not periods:
        return events
    if EVENT_DATE in events.columns:
        date_filters = (period.touches(EVENT_DATE) for period in periods)
        events = events.where(reduce(operator.or_, date_filters))
    return events.where(in_any_period(periods, EVENT_TIME))
