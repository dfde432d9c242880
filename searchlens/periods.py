"""Time ranges and fixed-interval alert schedules, all in UTC."""

from __future__ import annotations

import calendar
import operator
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import ceil, col, floor, lit, timestamp_micros, unix_micros

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MIN_TIMESTAMP = datetime.min.replace(tzinfo=timezone.utc)
_MAX_TIMESTAMP = datetime.max.replace(tzinfo=timezone.utc)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive values as UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=timezone.utc)
    return timestamp.astimezone(timezone.utc)


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time.min, timezone.utc)


def floor_timestamp(timestamp: datetime, step: timedelta) -> datetime:
    """Round ``timestamp`` down to the start of its minute, hour or other fixed ``step``."""
    return timestamp - (timestamp - EPOCH) % step


def add_months(timestamp: datetime, months: int) -> datetime:
    """Add calendar months, clamping to the last day of a shorter month."""
    year, month = divmod(timestamp.year * 12 + timestamp.month - 1 + months, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return timestamp.replace(
        year=year, month=month + 1, day=min(timestamp.day, last_day)
    )


@dataclass(frozen=True, order=True)
class Period:
    """A half-open time range ``[start, end)``; an omitted side is unbounded."""

    start: datetime = _MIN_TIMESTAMP
    end: datetime = _MAX_TIMESTAMP

    @classmethod
    def at(cls, timestamp: datetime) -> Period:
        """Return a period containing only ``timestamp``."""
        return cls(timestamp, timestamp + MICROSECOND)

    @classmethod
    def through(cls, as_of: datetime) -> Period:
        """Return a period covering all history up to and including ``as_of``."""
        return cls(end=as_of + MICROSECOND)

    @classmethod
    def last(cls, as_of: datetime, duration: timedelta) -> Period:
        """Return the trailing ``duration`` ending at ``as_of``, inclusive of both ends."""
        return cls(as_of - duration, as_of + MICROSECOND)

    @classmethod
    def last_months(cls, as_of: datetime, months: int) -> Period:
        """Return the trailing calendar months ending at ``as_of``, inclusive of both ends."""
        return cls(add_months(as_of, -months), as_of + MICROSECOND)

    @classmethod
    def of_days(cls, first_day: date, last_day: date) -> Period:
        """Return the full UTC days from ``first_day`` to ``last_day``, inclusive."""
        if last_day < first_day:
            raise ValueError(
                f"the last day {last_day} lies before the first day {first_day}"
            )
        return cls(start_of_day(first_day), start_of_day(last_day) + DAY)

    @property
    def first_day(self) -> date:
        return self.start.date()

    @property
    def last_day(self) -> date:
        return (self.end - MICROSECOND).date()

    def widened_to(self, step: timedelta) -> Period:
        """Expand the period to align with hour, day or other ``step`` boundaries."""
        last_step_start = floor_timestamp(self.end - MICROSECOND, step)
        return Period(floor_timestamp(self.start, step), last_step_start + step)

    def overlaps(self, other: Period) -> bool:
        return self.start < other.end and other.start < self.end

    def covers(self, other: Period) -> bool:
        return self.start <= other.start and other.end <= self.end

    def contains(self, timestamp: Column | str) -> Column:
        """Return a filter for timestamps in the period that supports predicate pushdown."""
        timestamp = col(timestamp) if isinstance(timestamp, str) else timestamp
        return self._bounds(
            lambda: timestamp >= self.start, lambda: timestamp < self.end
        )

    def touches(self, date_column: str) -> Column:
        """Return a filter for dates that overlap the period at least partially."""
        day = col(date_column)
        return self._bounds(lambda: day >= self.first_day, lambda: day <= self.last_day)

    def _bounds(
        self, lower: Callable[[], Column], upper: Callable[[], Column]
    ) -> Column:
        """Build a filter from the bounded sides only; Spark has no literal for the sentinels."""
        if self.start == _MIN_TIMESTAMP:
            return lit(True) if self.end == _MAX_TIMESTAMP else upper()
        return lower() if self.end == _MAX_TIMESTAMP else lower() & upper()


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping or adjacent periods."""
    merged: list[Period] = []
    for period in sorted(periods):
        if merged and period.start <= merged[-1].end:
            merged[-1] = Period(merged[-1].start, max(merged[-1].end, period.end))
        else:
            merged.append(period)
    return merged


def in_any_period(periods: Iterable[Period], timestamp: Column | str) -> Column:
    """Return a filter for timestamps in at least one of the periods."""
    return reduce(
        operator.or_, (period.contains(timestamp) for period in periods), lit(False)
    )


@dataclass(frozen=True)
class Ticks:
    """An alert evaluation schedule, where tick ``n`` occurs at ``origin + n * every``.

    Ticks run from 1 to the last one at or before ``until``. Slot ``n`` is the time bucket from
    tick ``n`` up to the next. Replays first aggregate the log by slot, so all downstream steps
    scale with the time range rather than with request volume.
    """

    origin: datetime
    until: datetime
    every: timedelta

    @property
    def last(self) -> int:
        return max((self.until - self.origin) // self.every, 0)

    def after(self, timestamp: datetime) -> Ticks:
        """Return the ticks after ``timestamp``, renumbered from 1."""
        return replace(
            self, origin=self.origin + replace(self, until=timestamp).last * self.every
        )

    def slots_in(self, duration: timedelta) -> int:
        """Return the number of slots in ``duration``."""
        num_slots, remainder = divmod(duration, self.every)
        if remainder:
            raise ValueError(
                f"{duration} is not a multiple of the check interval {self.every}"
            )
        return num_slots

    def seen(self, lookback: timedelta) -> Period:
        """Return the period spanned by the ``lookback`` windows of all ticks."""
        return Period(
            self.origin + self.every - lookback, self.origin + self.last * self.every
        )

    def numbers(self, spark: SparkSession) -> DataFrame:
        """Return one row per tick, with its number in the ``tick`` column."""
        return spark.range(1, self.last + 1).toDF("tick")

    def slot_of(self, timestamp: Column | str) -> Column:
        """Return the number of the latest tick at or before ``timestamp``."""
        return floor(self._elapsed(timestamp))

    def next_tick(self, timestamp: Column | str) -> Column:
        """Return the number of the earliest tick at or after ``timestamp``."""
        return ceil(self._elapsed(timestamp))

    def time_of(self, tick: Column) -> Column:
        """Convert a tick number to its timestamp."""
        return timestamp_micros(
            tick * (self.every // MICROSECOND) + self._origin_micros
        )

    @property
    def _origin_micros(self) -> int:
        return (self.origin - EPOCH) // MICROSECOND

    def _elapsed(self, timestamp: Column | str) -> Column:
        return (unix_micros(timestamp) - self._origin_micros) / (
            self.every // MICROSECOND
        )
