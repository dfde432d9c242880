"""Tests that compare data quality and health reports with hand-calculated results.

The malformed payloads are synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from searchlens.catalog import ALL_ENTRY_POINTS
from tests.building import ABSENT, AS_OF, ago, event, write_feeds
from tests.comparing import collect_sorted_rows

TODAY = date(2025, 11, 5)
YESTERDAY = date(2025, 11, 4)

# Runs "b" and "c" share a start time. Run "a" starts before them but finishes last.
# Run "early" starts before the lookback window.
CHECK_OUTCOMES = [
    ("a", ago(hours=3), False),
    ("a", ago(hours=0), True),
    ("b", ago(hours=2), True),
    *(("c", ago(hours=2), passed) for passed in (True, True, True, False, None)),
    ("edge", ago(days=31), None),
    ("early", ago(days=31, seconds=1), True),
    ("early", ago(days=30), True),
]
CHECK_RESULTS = [
    {
        "test_run_id": f"row {n}",
        "test_suite_run_id": run_id,
        "executed_at": ts,
        "passed": passed,
    }
    for n, (run_id, ts, passed) in enumerate(CHECK_OUTCOMES)
]


@pytest.fixture
def report(spark, data_dir, settings):
    def run_report(name, *columns, **feeds):
        return collect_sorted_rows(
            ALL_ENTRY_POINTS[name](spark, write_feeds(data_dir, **feeds), settings),
            *columns,
        )

    return run_report


def test_hourly_quality_degrades_only_when_missing_keys_exceed_threshold(report):
    def build_hour_events(hours_ago, *overrides):
        ts = ago(hours=hours_ago)
        return [event(ts, **fields) for fields in overrides] + [
            event(ts, service=None)
        ] * (20 - len(overrides))

    no_service = {"service": ABSENT}
    no_latency = {"latency": ABSENT, "name": "RERANK"}
    events = build_hour_events(
        24, no_service, no_latency, no_latency
    ) + build_hour_events(2, *[no_latency] * 3)
    events += build_hour_events(1, no_service, no_service) + [
        event(AS_OF) | {"value_json": "{"}
    ]
    assert report("event_data_quality", raw_events=events) == [
        (ago(hours=24), 20, 18, 90, 1, 2, 0, "PASS"),
        (ago(hours=2), 20, 17, 85, 0, 3, 0, "WARNING"),
        (ago(hours=1), 20, 20, 100, 2, 0, 0, "FAIL"),
        (AS_OF, 1, 1, 100, 0, 1, 1, "WARNING"),
    ]


def test_schema_drift_uses_latest_hundred_requests(report):
    presence_counts = {
        "service": 95,
        "database": 94,
        "user": 50,
        "role": 49,
        "latency": 0,
    }
    events = [
        event(
            **{
                field: None if n < count else ABSENT
                for field, count in presence_counts.items()
            }
        )
        for n in range(100)
    ]
    columns = ("field_path", "presence_pct", "drift_status")
    assert report(
        "schema_drift", *columns, raw_events=[*events, event(ago(minutes=11))]
    ) == [
        ("ai.obs.database.name", 94, "PARTIAL"),
        ("ai.obs.object.name", 95, "HEALTHY"),
        ("ai.obs.response_status_code", 100, "HEALTHY"),
        ("ai.obs.response_time_ms", 0, "MISSING"),
        ("ai.obs.role.name", 49, "DEGRADED"),
        ("ai.obs.schema.name", 100, "HEALTHY"),
        ("ai.obs.user.name", 50, "PARTIAL"),
    ]


def test_field_is_new_if_absent_in_week_before_last_day(report):
    events = [
        event(ago(days=8, seconds=1), extra={"back": 1}),
        event(ago(days=8), extra={"known": 1}),
        event(ago(days=1), extra={"in both": 1}),
        event(name="RERANK", extra={"other kind": 1}),
        *[event(extra={"back": None, "known": 1, "Known": {"nested": 1}})] * 2,
    ]
    assert report("new_event_fields", raw_events=events) == [
        ("ai.obs.Known", "attributes_json", AS_OF),
        ("ai.obs.back", "attributes_json", AS_OF),
    ]


def test_request_is_late_strictly_after_buffer_and_nightly_cutoffs(report):
    seconds_to_nightly = 11 * 3600 + 15 * 60
    delays = (
        180,
        180.5,
        seconds_to_nightly,
        seconds_to_nightly + 0.5,
        seconds_to_nightly + 0.5,
    )
    events = [
        event(ago(days=1), delay=timedelta(seconds=seconds)) for seconds in delays
    ]
    events.append(event(service=None, delay=timedelta(seconds=-2)))
    assert report("late_arrival_report", raw_events=events) == [
        (YESTERDAY, "shop", 5, 4, 2, 40_500.5),
        (TODAY, None, 1, 0, 0, -2),
    ]


@pytest.mark.parametrize("name", ["health_checks", "monitoring_health"])
def test_age_counts_hour_boundaries_and_stream_lag_includes_all_event_types(
    report, name
):
    events = [event(ago(minutes=61), service=None)] * 2 + [
        event(ago(minutes=1), name="RERANK")
    ]
    assert report(
        name, raw_events=events, rollup_archive=[{"metric_date": YESTERDAY}]
    ) == [
        ("DAILY_AGGREGATION", YESTERDAY, 39, "STALE"),
        ("EVENT_FLOW", TODAY, 2, "WARNING"),
        ("STREAM_LAG", TODAY, None, "PENDING_DATA"),
    ]


def test_latest_failures_use_most_recently_started_run(report):
    assert report(
        "latest_check_failures", "test_run_id", check_results=CHECK_RESULTS
    ) == [("row 6",)]


def test_check_trend_filters_entire_runs_by_start_time(report):
    assert report("check_trend", check_results=CHECK_RESULTS) == [
        (date(2025, 10, 5), 1, 0, 0, 1, 0),
        (TODAY, 3, 70, 50, 2, 3600),
    ]


def test_sixty_percent_pass_rate_is_degraded(report):
    events = [event(ago(hours=1), service=None)] * 2 + [event(ago(days=1))]
    events.append(event(ago(days=7), service="wiki"))
    assert report(
        "platform_health_score", raw_events=events, check_results=CHECK_RESULTS
    ) == [(AS_OF, 60, 4, 1, 2, 3, 67, "DEGRADED")]
