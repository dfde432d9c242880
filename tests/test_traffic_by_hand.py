"""Tests for traffic, error and quality reports against hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from searchlens.views import REPORTS
from tests.building import ABSENT, AS_OF, ago, event, write_feeds
from tests.comparing import collect_sorted_rows

TODAY = date(2025, 11, 5)
WEEK_AGO_DAY = date(2025, 10, 29)
HOUR = ago(hours=1)
HALF_PAST = ago(minutes=30)
SETTLED = ago(minutes=3)
WEEK_AGO = ago(days=7)

EVENTS = [
    *[event(HALF_PAST, latency=2001, session="s1", request_id="a")] * 2,
    event(
        HALF_PAST,
        user="bob",
        latency=2000,
        status="503",
        limit=0,
        session="s1",
        request_id="b",
    ),
    event(
        SETTLED, user=None, query=ABSENT, latency=ABSENT, status=ABSENT, limit=ABSENT
    ),
    event(
        WEEK_AGO,
        service=None,
        role=None,
        query="",
        latency=50,
        status=429,
        session="s1",
    ),
    event(AS_OF, service="wiki", latency=10, limit=0, session="s2"),
    event(ago(days=7, microseconds=1), service="old", latency=9000, status=500),
    event(ago(microseconds=-1), latency=9000, status=500),
    event(HALF_PAST, name="RERANK", latency=9000, status=500),
]

EXPECTED = {
    "slow_requests": [(HALF_PAST, "shop", "ann", "sales", "red shoes", 2001, 10)] * 2,
    "slowest_requests": [
        (1, HALF_PAST, "shop", "ann", "red shoes", 2001),
        (2, HALF_PAST, "shop", "ann", "red shoes", 2001),
        (3, HALF_PAST, "shop", "bob", "red shoes", 2000),
        (4, AS_OF, "wiki", "ann", "red shoes", 10),
        (5, SETTLED, "shop", None, None, None),
    ],
    "user_activity": [
        ("ann", "sales", 3, 4012 / 3, 2001, 0, HALF_PAST, AS_OF),
        ("ann", None, 1, 50, 50, 1, WEEK_AGO, WEEK_AGO),
        ("bob", "sales", 1, 2000, 2000, 1, HALF_PAST, HALF_PAST),
        (None, "sales", 1, -1, -1, 1, SETTLED, SETTLED),
    ],
    "daily_trends": [
        ("shop", TODAY, 4, 2, 1500.25, 2),
        ("wiki", TODAY, 1, 1, 10, 0),
        (None, WEEK_AGO_DAY, 1, 1, 50, 1),
    ],
    "hourly_volume": [(WEEK_AGO, None, 1), (HOUR, "shop", 4), (AS_OF, "wiki", 1)],
    "tenant_metrics": [
        ("sales", "old", WEEK_AGO_DAY, 1, 1, 9000, 9000, 1, 100),
        ("sales", "shop", TODAY, 4, 2, 1500.25, 2001, 2, 50),
        ("sales", "wiki", TODAY, 1, 1, 10, 10, 0, 0),
        (None, None, WEEK_AGO_DAY, 1, 1, 50, 50, 1, 100),
    ],
    "failed_requests": [
        (WEEK_AGO, None, "ann", None, "", 429),
        (HALF_PAST, "shop", "bob", "sales", "red shoes", 503),
        (SETTLED, "shop", None, "sales", "NULL_QUERY", -1),
    ],
    "error_breakdown": [("shop", 503, 1), (None, 429, 1)],
    "error_classification": [
        (429, "RATE_LIMITED", None, WEEK_AGO, 1, 1, 1),
        (503, "SERVER_ERROR", "shop", HOUR, 1, 1, 1),
    ],
    "query_quality": [
        ("", 1, 1, 1, 100, 50, "POOR"),
        ("red shoes", 4, 2, 2, 50, 1503, "NEEDS_IMPROVEMENT"),
    ],
    "search_quality": [
        ("shop", HOUR, 4, 20 / 3, 2, 1500.25, 2000.5, 2001, 2, 2, 2, 50),
        (None, WEEK_AGO, 1, 10, 0, 50, 50, 50, 1, 1, 0, 0),
    ],
    "session_traces": [
        ("s1", 4, 2, 1, 2, WEEK_AGO, HALF_PAST, 2, 503),
        ("s2", 1, 0, 1, 1, AS_OF, AS_OF, 0, 200),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_reports_handle_window_boundaries_nulls_and_duplicates(spark, data_dir, name):
    write_feeds(data_dir, raw_events=EVENTS)
    assert collect_sorted_rows(REPORTS[name](spark, data_dir)) == EXPECTED[name]


def test_error_classification_at_status_code_boundaries(spark, data_dir):
    error_classes = {
        399: "UNKNOWN",
        400: "CLIENT_ERROR",
        401: "AUTH_ERROR",
        403: "AUTH_ERROR",
    }
    error_classes |= {
        499: "CLIENT_ERROR",
        500: "SERVER_ERROR",
        599: "SERVER_ERROR",
        600: "UNKNOWN",
    }
    write_feeds(
        data_dir,
        raw_events=[event(status=code, user=None) for code in error_classes] * 2,
    )
    expected = [
        (code, name, "shop", HOUR, 2, 0, 1) for code, name in error_classes.items()
    ]
    assert (
        collect_sorted_rows(REPORTS["error_classification"](spark, data_dir))
        == expected
    )
    assert collect_sorted_rows(REPORTS["error_breakdown"](spark, data_dir)) == [
        ("shop", code, 2) for code in error_classes
    ]


def test_session_last_status_supports_full_bigint_range(spark, data_dir):
    statuses = [-(2**63), -1, 0, 2**63 - 1]
    events = [event(session=str(status), status=status) for status in statuses]
    events += [
        event(HOUR, session=str(status), status=2**63 - 1) for status in statuses
    ]
    write_feeds(data_dir, raw_events=events)
    assert collect_sorted_rows(
        REPORTS["session_traces"](spark, data_dir), "last_status"
    ) == list(zip(statuses))


def test_service_inactivity_thresholds_are_exclusive(spark, data_dir):
    day_ago = ago(days=1)
    over_week_ago = ago(days=7, microseconds=1)
    boundary_events = [
        event(day_ago, database=None, role=None),
        event(WEEK_AGO, service="week"),
    ]
    write_feeds(data_dir, raw_events=EVENTS + boundary_events)
    assert collect_sorted_rows(
        REPORTS["service_registry"](spark, data_dir).drop("schema_name")
    ) == [
        ("old", "retail", over_week_ago, over_week_ago, 1, 1, 1, 9000, "INACTIVE"),
        ("shop", "retail", HALF_PAST, SETTLED, 4, 2, 1, 1500.25, "ACTIVE"),
        ("shop", None, day_ago, day_ago, 1, 1, 0, 100, "ACTIVE"),
        ("week", "retail", WEEK_AGO, WEEK_AGO, 1, 1, 1, 100, "LOW_ACTIVITY"),
        ("wiki", "retail", AS_OF, AS_OF, 1, 1, 1, 10, "ACTIVE"),
    ]


def test_year_over_year_compares_same_month_of_prior_year(spark, data_dir):
    columns = (
        "metric_date",
        "user_name",
        "total_requests",
        "avg_latency_ms",
        "error_count",
    )
    archive_rows = [
        (date(2024, 2, 29), "ann", 4, None, 0),
        *[(date(2025, 2, 1), "ann", 1, 10.0, 1)] * 2,
        (date(2025, 2, 28), None, 6, 50.0, 0),
        (date(2025, 2, 28), "bob", 2, None, 1),
        (date(2025, 3, 1), "ann", 5, 1.0, 0),
    ]
    write_feeds(
        data_dir, rollup_archive=[dict(zip(columns, row)) for row in archive_rows]
    )
    assert collect_sorted_rows(REPORTS["monthly_year_over_year"](spark, data_dir)) == [
        (date(2024, 2, 1), None, 4, 0, 1, None, None, None),
        (date(2025, 2, 1), None, 10, 3, 2, 40, 4, 150),
        (date(2025, 3, 1), None, 5, 0, 1, 1, None, None),
    ]
