"""Tests that compare cost reports with hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from searchlens.views import REPORTS
from tests.building import ago, event, write_feeds
from tests.comparing import collect_sorted_rows

DAY = date(2025, 11, 4)
MONDAY = date(2025, 11, 3)
MONTH = date(2025, 11, 1)
HOUR = ago(days=1)
MONTH_AGO = datetime(2025, 10, 5, 15)
YEAR_AGO = datetime(2024, 11, 5, 15)


def build_records(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


FEEDS = {
    "raw_events": [
        *[event(HOUR), event(HOUR, service=None)] * 2,
        event(HOUR, user=None, role=None),
        event(HOUR, service="wiki"),
    ],
    "usage_daily": build_records(
        "usage_date service_name consumption_type credits tokens",
        *[(datetime(2025, 11, 4), "shop", "SERVING", Decimal("0.25"), "2.5")] * 2,
        (datetime(2025, 11, 4, 12), "shop", "OTHER", Decimal("0.5"), "1,204"),
        (datetime(2025, 10, 5), "idle", "EMBED_TEXT_TOKENS", Decimal(4), "10"),
        (YEAR_AGO, "idle", "BATCH", Decimal(-2), None),
        (YEAR_AGO.replace(hour=14), "idle", "BATCH", Decimal(7), None),
    ),
    "serving_hourly": build_records(
        "start_time service_name credits",
        *[(HOUR, "shop", Decimal("0.25"))] * 2,
        (MONTH_AGO, "idle", Decimal("0.00005")),
        (MONTH_AGO.replace(hour=14), "idle", Decimal(1)),
    ),
    "metering": build_records(
        "start_time warehouse_name credits_used",
        *[(HOUR, "monitor_wh", Decimal("0.5"))] * 2,
        (HOUR, "MONITOR_WH", Decimal(99)),
        (MONTH_AGO, "monitor_wh", Decimal(2)),
        (MONTH_AGO.replace(hour=14), "monitor_wh", Decimal(50)),
    ),
    "pricing": build_records(
        "service_type credit_per_req effective_from effective_to",
        ("WAREHOUSE_CREDIT_RATE", 0.004, date(2025, 1, 1), None),
        ("WAREHOUSE_CREDIT_RATE", 0.009, MONTH, date(2026, 1, 1)),
        ("SEARCH", 0.25, DAY, DAY),
        ("SEARCH", 0.5, MONTH, DAY),
        ("SEARCH", 9.0, None, None),
    ),
}

CURRENT_MONTH_ROWS = [
    ("shop", MONTH, 3, 1, 0.5, 0, 0, 1, 3, 6, 0.33333333),
    ("wiki", MONTH, 1, 1, 0, 0, 0, 0, 0, None, 0),
    (None, MONTH, 2, 1, 0, 0, 0, 0, 0, None, 0),
]
EXPECTED = {
    "service_costs": [
        (YEAR_AGO.date(), None, None, "idle", "BATCH", -2, None, None),
        (MONTH_AGO.date(), None, None, "idle", "EMBED_TEXT_TOKENS", 4, None, 10),
        (DAY, None, None, "shop", "OTHER", 0.5, None, None),
        *[(DAY, None, None, "shop", "SERVING", 0.25, None, 3)] * 2,
    ],
    "serving_costs": [
        (MONTH_AGO, None, "idle", None, None, 0.00005, 0.0002, None),
        *[(HOUR, None, "shop", None, None, 0.25, 0.75, None)] * 2,
    ],
    "chargeback_by_role": [
        ("sales", "shop", MONDAY, 2, 3, 66.67, 1, 0.666667, 2),
        ("sales", "wiki", MONDAY, 1, 1, 100, 0, None, None),
        (None, "shop", MONDAY, 1, 3, 33.33, 1, 0.333333, 1),
    ],
    "cost_showback": [("sales", MONTH, 3, 0.666667, 2), (None, MONTH, 1, 0.333333, 1)],
    "cost_by_service": [
        ("idle", date(2024, 11, 1), None, None, 0, 0, -2, -2, -6, None, None, False),
        ("idle", date(2025, 10, 1), None, None, 0, 4, 0, 4, 12, 10, None, False),
        *((*row, True) for row in CURRENT_MONTH_ROWS),
    ],
    "current_month_costs": CURRENT_MONTH_ROWS,
    "daily_compute_costs": [
        (MONTH_AGO.date(), "monitor_wh", 2, 8),
        (DAY, "monitor_wh", 1, 4),
    ],
    "compute_cost_attribution": [
        (HOUR, "shop", "ann", "sales", 2, 0.333333, 1),
        (HOUR, "shop", None, None, 1, 0.166667, 0.5),
        (HOUR, "wiki", "ann", "sales", 1, 0.166667, 0.5),
        (HOUR, None, "ann", "sales", 2, 0.333333, 1),
    ],
    "top_spenders": [
        (1, "shop", "ann", "sales", 1, 0.333333, 2, 2.5),
        (2, None, "ann", "sales", 1, 0.333333, 2, 2.5),
        (3, "shop", None, None, 0.5, 0.166667, 1, None),
        (4, "wiki", "ann", "sales", 0.5, 0.166667, 1, 2.5),
    ],
    "spend_by_role": [("sales", 3, 2.5)],
    "billing_reconciliation": [
        ("idle", MONTH_AGO.date(), 0, 4, None, 1.00005, -1.00005, 4, "MISMATCH"),
        ("shop", DAY, 3, 1, 0.5, 0.5, 0, 0, "MATCHED"),
        ("wiki", DAY, 1, None, None, None, 0, 0, "UNBILLED"),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_cost_reports_handle_boundaries_nulls_and_duplicates(spark, data_dir, name):
    assert (
        collect_sorted_rows(REPORTS[name](spark, write_feeds(data_dir, **FEEDS)))
        == EXPECTED[name]
    )


def test_overlapping_prices_resolve_to_latest_effective_date(spark, data_dir):
    overlaps = REPORTS["price_overlaps"](spark, write_feeds(data_dir, **FEEDS))
    columns = ("prices_in_force", "credit_per_req", "request_count", "credits_at_stake")
    assert collect_sorted_rows(overlaps, "metric_date", *columns) == [
        (DAY, 2, 0.25, 6, 1.5)
    ]
