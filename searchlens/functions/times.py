"""UTC date and time expressions.

These operate on epoch time, so unlike ``date_trunc`` and ``to_date`` they are independent of the
session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    dayofweek,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
)

from searchlens.periods import DAY, EPOCH, HOUR, MINUTE

EVENT_TIME = "event_timestamp"


def _intervals_since_epoch(moment: Column | str, interval: timedelta) -> Column:
    return floor(unix_seconds(moment) / int(interval.total_seconds()))


def floor_time(moment: Column | str, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned ``interval``."""
    return timestamp_seconds(
        _intervals_since_epoch(moment, interval) * int(interval.total_seconds())
    )


def utc_minute(moment: Column | str = EVENT_TIME) -> Column:
    return floor_time(moment, MINUTE)


def utc_hour(moment: Column | str = EVENT_TIME) -> Column:
    return floor_time(moment, HOUR)


def utc_date(moment: Column | str = EVENT_TIME) -> Column:
    return date_from_unix_date(_intervals_since_epoch(moment, DAY).cast("int"))


def utc_week(moment: Column | str = EVENT_TIME) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(utc_date(moment), "week")


def utc_month(moment: Column | str = EVENT_TIME) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(utc_date(moment), "month")


def hour_of_day(moment: Column | str = EVENT_TIME) -> Column:
    return pmod(_intervals_since_epoch(moment, HOUR), lit(24)).cast("int")


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * int(DAY.total_seconds()))


def shift_timestamp(moment: Column | str, offset: timedelta) -> Column:
    """Add a fixed offset to a timestamp, independent of daylight saving time."""
    return timestamp_micros(unix_micros(moment) + offset // timedelta(microseconds=1))


def count_hour_boundaries(since: Column | str, as_of: datetime) -> Column:
    """Count the hour boundaries between ``since`` and ``as_of``, e.g. 1 for 10:59 to 11:01."""
    return (as_of - EPOCH) // HOUR - _intervals_since_epoch(since, HOUR)


def to_local_time(moment: Column | str, time_zone: str) -> Column:
    """Convert a timestamp to local time in ``time_zone``, returned as ``timestamp_ntz``."""
    utc_ntz = timestamp_add(
        "MICROSECOND", unix_micros(moment), lit("1970-01-01").cast("timestamp_ntz")
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_ntz)
