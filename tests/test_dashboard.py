"""Tests that compare dashboard tables with the reference SQL of their source reports."""

from __future__ import annotations

from searchlens.catalog import get_reference_sql
from searchlens.jobs.dashboard import PANELS, dashboard_refresh
from searchlens.sources.tables import Store
from tests.awkward_feeds import generate_edge_case_feeds
from tests.building import append_feed_file
from tests.comparing import (
    assert_same_rows,
    collect_records,
    collect_sorted_rows,
    fetch_sql_rows,
)


def build_panel_sql(panel) -> str:
    if not panel.rows:
        return get_reference_sql(panel.report)
    order_by = ", ".join(
        f"{key[1:]} DESC" if key.startswith("-") else key for key in panel.order
    )
    return f"""SELECT row_number() OVER (ORDER BY {order_by}) AS rank_no, *
        FROM ({get_reference_sql(panel.report)}) QUALIFY rank_no <= {panel.rows}"""


def test_refresh_stores_all_panels_except_one_with_missing_feed(
    spark, data_dir, settings
):
    for name, rows in generate_edge_case_feeds(seed=6).items():
        if name != "freshness_log":
            append_feed_file(data_dir, name, rows)
    refresh_results = collect_records(dashboard_refresh(spark, data_dir, settings))
    statuses = {status["panel"]: status for status in refresh_results}
    tabs = {"overview", "latency", "abuse", "cost", "trends", "governance"}
    assert {status["tab"] for status in refresh_results} == tabs

    store = Store.of(spark, settings)
    for panel in PANELS:
        status = statuses[panel.report]
        if panel.report == "freshness_status":
            assert status["status"] == "FAILED" and "freshness_log" in status["error"]
            continue
        stored_rows = collect_sorted_rows(
            store.read(f"dashboard/obs_admin/{panel.tab}/{panel.report}")
        )
        assert (status["status"], status["row_count"]) == ("OK", len(stored_rows))
        assert_same_rows(stored_rows, fetch_sql_rows(build_panel_sql(panel), data_dir))
