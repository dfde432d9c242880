"""Tests for the scheduled monitoring run: due tasks, failure propagation and catch-up."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

from searchlens.catalog import get_reference_sql
from searchlens.jobs.monitoring_run import STAGES, Task, every, scheduled_monitoring_run
from searchlens.periods import DAY, HOUR
from searchlens.sources.tables import Store
from tests.awkward_feeds import generate_edge_case_feeds
from tests.building import append_feed_file, ago, event, write_feeds
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_as_map,
    collect_sorted_rows,
    fetch_sql_rows,
)


def run_selected_tasks(task_names, spark, data_dir, settings, *run_times):
    """Run ingestion and the named production tasks at each run time, and return the store."""
    selected_names = {"stream_request_ingest", *task_names}
    stages = [
        [task for task in stage if task.name in selected_names] for stage in STAGES
    ]
    for as_of in run_times:
        run_settings = replace(settings, as_of=as_of)
        log_df = scheduled_monitoring_run(
            spark, data_dir, run_settings, stages, views=False
        )
        assert collect_as_map(log_df, "task", "error") == dict.fromkeys(selected_names)
    return Store.of(spark, settings)


def test_all_tasks_catch_up_after_downtime(spark, data_dir, settings):
    feeds = generate_edge_case_feeds(seed=7)
    feeds["raw_events"] = [
        row for row in feeds["raw_events"] if row["event_timestamp"] > ago(days=12)
    ]
    feeds["rollup_archive"].append(
        {"metric_date": date(2025, 10, 1), "user_name": "unlogged"}
    )
    write_feeds(data_dir, **feeds)

    initial_log_df = scheduled_monitoring_run(
        spark, data_dir, replace(settings, as_of=ago(days=8))
    )
    catchup_log_df = scheduled_monitoring_run(spark, data_dir, settings)
    for log_df in (initial_log_df, catchup_log_df):
        assert set(collect_sorted_rows(log_df, "status", "error")) == {("DONE", None)}

    for name, view in {
        "stream_alert_state": "stored_service_alert_state",
        "stream_abuse_alerts": "stored_abuse_alerts",
        "stream_hourly_metrics": "stored_hourly_metrics",
        "stream_daily_service_summary": "stored_daily_service_summary",
        "alert_cooldown_outbox": "stored_spike_outbox",
        "pricing_default_merge": "stored_pricing",
        "service_hourly_metrics": "service_hourly_metrics",
    }.items():
        assert assert_matches_sql(
            spark.table(view).drop("day", "month"), name, data_dir
        )
    backfill_sql = get_reference_sql("backfill_priced_rollup")
    traffic_sql = f"SELECT * EXCLUDE total_estimated_credits FROM ({backfill_sql})"
    priced_df = spark.table("stored_priced_daily_metrics").drop(
        "total_estimated_credits", "month"
    )
    assert_same_rows(
        collect_sorted_rows(priced_df), fetch_sql_rows(traffic_sql, data_dir)
    )
    silence_alerts_sql = (
        f"SELECT evaluated_at FROM ({get_reference_sql('alert_silence_replay')})"
    )
    outbox_df = spark.table("stored_alert_outbox").where("alert_name = 'silence'")
    assert collect_sorted_rows(outbox_df, "fired_at") == fetch_sql_rows(
        silence_alerts_sql, data_dir
    )
    assert set(collect_sorted_rows(spark.table("rollup_drift"), "drift_status")) == {
        ("MATCHED",)
    }
    health_statuses = collect_as_map(
        spark.table("stored_latest_health_checks"), "check_name", "health_status"
    )
    assert health_statuses["STREAM_LAG"] == "CAUGHT_UP"
    min_retained_date_sql = (
        "SELECT min(metric_date) FROM rollup_archive WHERE metric_date >= '2023-11-05'"
    )
    min_retained_date_df = spark.sql(
        "SELECT min(metric_date) FROM stored_user_daily_metrics"
    )
    assert collect_sorted_rows(min_retained_date_df) == fetch_sql_rows(
        min_retained_date_sql, data_dir
    )
    assert (
        spark.table("stored_user_daily_metrics").where("user_name = 'unlogged'").count()
        == 1
    )


def test_downtime_during_incident_does_not_drop_alerts(spark, data_dir, settings):
    polls = [(ago(minutes=45), "FAILED"), (ago(minutes=25), "ACTIVE")]
    credit_usage = {"warehouse_name": "monitor_wh", "credits_used": Decimal(11)}
    write_feeds(
        data_dir,
        raw_events=[event(ago(minutes=113))] * 10_001 + [event(ago(minutes=20))],
        freshness_log=[
            {"check_timestamp": polled_at, "indexing_state": state}
            for polled_at, state in polls
        ],
        metering=[credit_usage | {"start_time": ago(hours=1)}],
        check_results=[{"test_suite_run_id": "run", "executed_at": ago(minutes=30)}],
        rollup_archive=[{"metric_date": date(2025, 11, 3)}],
    )
    append_feed_file(data_dir, "raw_events", [event(ago(weeks=1, minutes=-59))])
    append_feed_file(data_dir, "raw_events", [event(ago(minutes=19))])
    tasks = ("log_index_snapshots", "check_due_alerts")
    for scenario, run_offsets in (
        ("stopped", (60, 0)),
        ("running", (60, 57, 40, 15, 0)),
    ):
        run_settings = replace(
            settings,
            store_dir=settings.store_dir + scenario,
            monitoring_start=ago(hours=1),
        )
        store = run_selected_tasks(
            tasks, spark, data_dir, run_settings, *(ago(minutes=n) for n in run_offsets)
        )
        alert_offsets = {
            "check_failures": (0,),
            "daily_cost": (0,),
            "monitoring_stale": (0,),
            "seasonal_volume": (0,),
            "silence": (45, 30),
            "stale_index": (40, 30),
            "user_abuse": (58, 56, 54),
        }
        expected = [
            (alert, ago(minutes=n))
            for alert in alert_offsets
            for n in alert_offsets[alert]
        ]
        assert (
            collect_sorted_rows(store.read("alert_outbox"), "alert_name", "fired_at")
            == expected
        )
        assert collect_sorted_rows(store.read("alert_state")) == [
            ("daily_cost", ago(minutes=0), None, "FIRING", 1),
            ("silence", ago(minutes=30), ago(minutes=15), "RESOLVED", 2),
        ]


def test_priced_rollup_is_independent_of_downtime_and_price_arrival_time(
    spark, data_dir, settings
):
    price_without_rate = {"service_type": "SEARCH", "effective_from": date(2025, 11, 1)}
    write_feeds(
        data_dir,
        raw_events=[event(ago(days=n)) for n in (1, 2, 3)],
        pricing=[price_without_rate],
    )
    tasks = ("refresh_prices", "nightly_priced_rollup")
    downtime_settings = replace(settings, store_dir=settings.store_dir + "stopped")
    run_selected_tasks(tasks, spark, data_dir, settings, ago(days=2), ago(days=1))
    run_selected_tasks(tasks, spark, data_dir, downtime_settings, ago(days=2))
    price = {
        "service_type": "SEARCH",
        "credit_per_req": 0.5,
        "effective_from": date(2025, 11, 4),
    }
    append_feed_file(data_dir, "pricing", [price])
    for run_settings in (settings, downtime_settings):
        priced_df = run_selected_tasks(
            tasks, spark, data_dir, run_settings, ago(days=0)
        ).read("priced_daily_metrics")
        credits = collect_as_map(priced_df, "metric_date", "total_estimated_credits")
        assert list(credits.values()) == [None, None, 0.5]


def test_missed_weekly_reports_are_backfilled_as_of_scheduled_dates(
    spark, data_dir, settings
):
    write_feeds(data_dir, raw_events=[event(ago(days=days)) for days in (1, 3, 10, 10)])
    store = run_selected_tasks(
        ["executive_report"], spark, data_dir, settings, ago(days=15), ago(days=0)
    )
    assert collect_sorted_rows(
        store.read("executive_reports"), "report_date", "total_requests"
    ) == [
        (date(2025, 10, 20), 0),
        (date(2025, 10, 27), 2),
        (date(2025, 11, 3), 1),
    ]


def test_failed_task_blocks_only_downstream_tasks_and_is_retried(
    spark, data_dir, settings
):
    failures = [OSError("disk full")]
    due_times: list[datetime] = []

    def fail_once(task_context):
        if failures:
            raise failures.pop()

    def record_due_time(task_context):
        due_times.append(task_context.due_at.replace(tzinfo=None))

    stages = (
        (
            Task("load", every(HOUR), fail_once),
            Task("nightly", every(DAY), record_due_time),
        ),
        (Task("report", every(HOUR), record_due_time, needs=("load",)),),
    )

    def run_and_get_statuses():
        log_df = scheduled_monitoring_run(
            spark, data_dir, settings, stages, views=False
        )
        return collect_as_map(log_df, "task", "status")

    assert run_and_get_statuses() == {
        "load": "FAILED",
        "nightly": "DONE",
        "report": "BLOCKED",
    }
    assert run_and_get_statuses() == {
        "load": "DONE",
        "nightly": "NOT_DUE",
        "report": "DONE",
    }
    assert set(run_and_get_statuses().values()) == {"NOT_DUE"}
    assert due_times == [ago(hours=15), ago(hours=0)]
