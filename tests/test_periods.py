"""Tests for periods, ticks and schedule due times."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from searchlens import Period, Settings, Ticks
from searchlens.jobs.monitoring_run import every, monthly, weekly
from searchlens.periods import DAY, HOUR, MINUTE, add_months, merge_periods


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=timezone.utc)


def days(start_day: int, end_day: int) -> Period:
    return Period.of_days(date(2025, 1, start_day), date(2025, 1, end_day))


def test_add_months_clamps_to_month_end():
    assert add_months(utc(2024, 3, 31, 9), -1) == utc(2024, 2, 29, 9)
    assert add_months(utc(2024, 2, 29), -24) == utc(2022, 2, 28)
    assert add_months(utc(2025, 12, 1), 1) == utc(2026, 1, 1)


def test_settings_normalize_as_of_to_utc():
    settings = Settings(
        as_of=datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    )
    assert settings.as_of == utc(2024, 12, 31, 23)
    assert settings.yesterday == date(2024, 12, 30)


def test_merges_overlapping_and_adjacent_periods():
    periods = [days(7, 7), days(1, 4), days(2, 2), days(5, 5)]
    assert merge_periods(periods) == [days(1, 5), days(7, 7)]


def test_ticks_after_preserves_schedule_alignment():
    ticks = Ticks(utc(2025, 1, 1, 0, 1), utc(2025, 1, 1, 0, 30), 10 * MINUTE)
    remaining_ticks = ticks.after(utc(2025, 1, 1, 0, 15))
    assert (remaining_ticks.origin, remaining_ticks.last) == (utc(2025, 1, 1, 0, 11), 1)
    assert ticks.after(utc(2025, 1, 1, 0, 21)).last == 0
    assert ticks.after(utc(2024, 1, 1)) == ticks


def test_period_rejects_end_date_before_start_date():
    with pytest.raises(ValueError, match="lies before"):
        days(2, 1)


def test_ticks_start_after_origin_and_do_not_exceed_end_time():
    ticks = Ticks(utc(2025, 1, 1), utc(2025, 1, 1, 0, 14), 5 * MINUTE)
    assert ticks.last == 2
    assert ticks.seen(15 * MINUTE) == Period(
        utc(2024, 12, 31, 23, 50), utc(2025, 1, 1, 0, 10)
    )
    with pytest.raises(ValueError, match="not a multiple"):
        ticks.slots_in(7 * MINUTE)


@pytest.mark.parametrize(
    ("schedule", "as_of", "due_at"),
    [
        (every(DAY, 2 * HOUR), utc(2025, 11, 5, 2), utc(2025, 11, 5, 2)),
        (every(DAY, 2 * HOUR), utc(2025, 11, 5, 1, 59), utc(2025, 11, 4, 2)),
        (weekly(8 * HOUR), utc(2025, 11, 5), utc(2025, 11, 3, 8)),
        (weekly(8 * HOUR), utc(2025, 11, 3, 7), utc(2025, 10, 27, 8)),
        (monthly(3 * HOUR), utc(2025, 11, 1, 2), utc(2025, 10, 1, 3)),
    ],
)
def test_schedule_returns_latest_due_time(schedule, as_of, due_at):
    assert schedule(as_of) == due_at
