"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from searchlens.catalog import STREAMING_JOBS
from searchlens.operators.rollups import (
    build_daily_service_summary,
    compute_hourly_metrics,
)
from searchlens.sources.batch_tables import BatchTable
from searchlens.sources.feeds import Feeds
from searchlens.sources.tables import Store
from searchlens.streaming import (
    alerts,
    folding,
    ingest,
    live,
    metrics,
    sla_audit,
    totals,
)
from tests.awkward_feeds import generate_edge_case_feeds
from tests.building import AS_OF, append_feed_file, ago, event, write_feeds
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_as_map,
    collect_sorted_rows,
    count_rows_per_file,
)
from tests.stopping import stop_after_changing

FEEDS = generate_edge_case_feeds(seed=3)
LATEST_EVENTS = [
    row for row in FEEDS["raw_events"] if row["event_timestamp"] > ago(days=9)
]

# The first table each stream writes. A crash right after that write leaves the batch incomplete.
FIRST_TABLE_BY_STREAM = {
    "stream_alert_check": totals.ARRIVAL_TOTALS,
    "stream_hourly_service_rollup": totals.HOURLY_SERVICE_TOTALS,
    "stream_daily_user_rollup": totals.DAILY_USER_TOTALS,
    "stream_hourly_metrics": metrics.LOOKBACK_REQUESTS,
    "stream_daily_service_summary": metrics.HOURLY_METRICS,
    "stream_p95_alerts": alerts.SLOT_LATENCIES,
    "stream_abuse_alerts": alerts.MINUTE_COUNTS,
    "stream_alert_state": alerts.SLOT_TOTALS,
    "stream_sla_change_audit": sla_audit.EDIT_LOG,
}


@pytest.mark.parametrize(
    "name", ["stream_hourly_metrics", "stream_daily_user_rollup", "stream_abuse_alerts"]
)
def test_late_events_in_every_hour_write_only_affected_groups(
    spark, data_dir, settings, name
):
    hours = [ago(hours=hour) for hour in range(1, 73)]
    initial_events = [event(ts, user=f"user {i}") for ts in hours for i in range(200)]
    append_feed_file(
        data_dir, "raw_events", initial_events + [event(hours[0], user="user 0")] * 49
    )
    STREAMING_JOBS[name](spark, data_dir, settings)
    initial_files = {file.name for file in count_rows_per_file(settings.store_dir)}

    append_feed_file(
        data_dir, "raw_events", [event(ts, user="user 0", latency=900) for ts in hours]
    )
    with stop_after_changing(FIRST_TABLE_BY_STREAM[name]), pytest.raises(
        StreamingQueryException
    ):
        STREAMING_JOBS[name](spark, data_dir, settings)
    assert assert_matches_sql(
        STREAMING_JOBS[name](spark, data_dir, settings), name, data_dir
    )
    rows_per_file = count_rows_per_file(settings.store_dir)
    assert (
        sum(
            count
            for file, count in rows_per_file.items()
            if file.name not in initial_files
        )
        <= 2 * 72 + 4
    )

    folding.fold_batches(spark, data_dir, settings)
    assert assert_matches_sql(
        STREAMING_JOBS[name](spark, data_dir, settings), name, data_dir
    )


def test_new_streams_read_from_request_table_once_it_exists(spark, data_dir, settings):
    append_feed_file(data_dir, "raw_events", LATEST_EVENTS[0::3])
    append_feed_file(data_dir, "raw_events", LATEST_EVENTS[1::3])
    totals.stream_alert_check(spark, data_dir, settings)
    ingest.stream_request_ingest(
        spark, data_dir, replace(settings, max_files_per_batch=1)
    )
    totals.stream_hourly_service_rollup(spark, data_dir, settings)

    append_feed_file(data_dir, "raw_events", LATEST_EVENTS[2::3])
    for name in (
        "stream_hourly_service_rollup",
        "stream_alert_check",
        "stream_request_ingest",
    ):
        assert assert_matches_sql(
            STREAMING_JOBS[name](spark, data_dir, settings), name, data_dir
        )
    sources = {
        file.stem: file.read_text()
        for file in Path(settings.store_dir).glob("*/*.source")
    }
    assert sources == {
        "arrival_totals": "raw_events",
        "hourly_service_totals": "requests",
    }


def test_file_with_old_modification_time_is_ingested(spark, data_dir, settings):
    append_feed_file(data_dir, "raw_events", [event()])
    ingest.stream_request_ingest(spark, data_dir, settings)
    os.utime(append_feed_file(data_dir, "raw_events", [event()]), (0, 0))
    assert ingest.stream_request_ingest(spark, data_dir, settings).count() == 2


def test_late_low_latency_requests_retract_p95_alerts(spark, data_dir, settings):
    append_feed_file(data_dir, "raw_events", [event(ago(minutes=58), latency=9000)])
    initial_alerts_df = alerts.stream_p95_alerts(spark, data_dir, settings)
    assert collect_sorted_rows(initial_alerts_df, "evaluated_at") == [
        (ago(minutes=minutes),) for minutes in (55, 50, 45)
    ]

    append_feed_file(data_dir, "raw_events", [event(ago(minutes=62), latency=10)] * 30)
    remaining_alerts_df = alerts.stream_p95_alerts(spark, data_dir, settings)
    assert collect_sorted_rows(remaining_alerts_df) == [
        (ago(minutes=45), "shop", 9000, 1)
    ]


def test_late_requests_do_not_affect_p95_alerts_of_other_services(
    spark, data_dir, settings
):
    slow_events = [
        event(ago(minutes=58), service=name, latency=9000)
        for name in ("shop", "wiki", None)
    ]
    append_feed_file(data_dir, "raw_events", slow_events)
    initial_alerts = collect_sorted_rows(
        alerts.stream_p95_alerts(spark, data_dir, settings)
    )

    append_feed_file(data_dir, "raw_events", [event(ago(minutes=58), latency=10)] * 30)
    remaining_alerts = collect_sorted_rows(
        alerts.stream_p95_alerts(spark, data_dir, settings)
    )
    assert len(initial_alerts) == 9 and remaining_alerts == [
        row for row in initial_alerts if row[1] != "shop"
    ]


def test_alert_resolves_over_time_without_new_events(spark, data_dir, settings):
    append_feed_file(data_dir, "raw_events", [event(ago(minutes=6), status=500)])
    firing_df = alerts.stream_alert_state(
        spark, data_dir, replace(settings, as_of=ago(minutes=5))
    )
    assert collect_sorted_rows(firing_df) == [
        ("shop", ago(minutes=5), None, "FIRING", 1)
    ]
    resolved_df = alerts.stream_alert_state(spark, data_dir, settings)
    assert collect_sorted_rows(resolved_df) == [
        ("shop", ago(minutes=5), AS_OF, "RESOLVED", 1)
    ]


def test_metrics_lookback_window_only_moves_forward(spark, data_dir, settings):
    append_feed_file(data_dir, "raw_events", LATEST_EVENTS)
    earlier_settings = replace(settings, as_of=ago(days=1, minutes=7))
    metrics.stream_hourly_metrics(spark, data_dir, earlier_settings)

    expected_df = compute_hourly_metrics(
        Feeds(spark, data_dir).filled_requests(settings.settled)
    )
    hourly_df = metrics.stream_hourly_metrics(spark, data_dir, settings)
    assert_same_rows(collect_sorted_rows(hourly_df), collect_sorted_rows(expected_df))
    daily_df = metrics.stream_daily_service_summary(spark, data_dir, settings)
    assert_same_rows(
        collect_sorted_rows(daily_df),
        collect_sorted_rows(build_daily_service_summary(expected_df)),
    )
    with pytest.raises(ValueError, match="cannot go back"):
        metrics.stream_hourly_metrics(spark, data_dir, earlier_settings)


def test_table_rejects_stream_with_different_checkpoint(spark, data_dir, settings):
    append_feed_file(data_dir, "raw_events", [event()])
    Store.of(spark, settings).set_note(f"{totals.ARRIVAL_TOTALS.name}.stream", "lost")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        totals.stream_alert_check(spark, data_dir, settings)


def test_sla_audit_assigns_unique_change_ids(spark, data_dir, settings):
    write_feeds(data_dir, sla_edits=FEEDS["sla_edits"], slas=FEEDS["slas"] * 2)
    changes_df = sla_audit.stream_sla_change_audit(spark, data_dir, settings)
    history_df = Store.of(spark, settings).table(sla_audit.SLA_HISTORY).read()
    assert (
        len(collect_as_map(history_df, "change_id", "action"))
        > changes_df.distinct().count()
    )


def test_live_windows_and_notifications_survive_restarts(spark, data_dir, settings):
    sorted_events = sorted(LATEST_EVENTS, key=lambda row: row["arrived_at"])
    for batch in (sorted_events[:-900], sorted_events[-900:-400], sorted_events[-400:]):
        append_feed_file(data_dir, "raw_events", batch)
        notifications_df = live.stream_live_notifications(spark, data_dir, settings)
    assert assert_matches_sql(notifications_df, "stream_live_notifications", data_dir)
    windows_df = live.stream_live_service_metrics(spark, data_dir, settings)
    assert assert_matches_sql(windows_df, "stream_live_service_metrics", data_dir)


def test_idle_service_alert_resolves_and_late_events_are_counted(
    spark, data_dir, settings
):
    events = [
        event(ago(minutes=31), status=500),
        event(
            ago(days=1, minutes=21), service="wiki", status=500, delay=timedelta(days=1)
        ),
        event(
            ago(days=-9, minutes=16), service="wrong clock", delay=timedelta(days=-9)
        ),
    ]
    append_feed_file(data_dir, "raw_events", events)
    assert collect_sorted_rows(
        live.stream_live_notifications(spark, data_dir, settings)
    ) == [
        ("shop", ago(minutes=30), "FIRING", 100, 1),
        ("shop", ago(minutes=25), "RESOLVED", None, 1),
    ]
    windows_df = Store.of(spark, settings).read(live.LIVE_METRICS.name)
    assert collect_sorted_rows(
        windows_df, "window_end", "service_name", "request_count", "late_count"
    ) == [
        (ago(minutes=30), "shop", 1, 0),
        (ago(minutes=20), "wiki", 0, 1),
    ]


def test_events_for_closed_window_count_as_late(spark, data_dir, settings, caplog):
    for batch_timestamps in (
        [ago(hours=1), ago(minutes=10)],
        [ago(hours=1)] * 2,
        [ago(minutes=2)],
    ):
        append_feed_file(data_dir, "raw_events", map(event, batch_timestamps))
        windows_df = live.stream_live_service_metrics(spark, data_dir, settings)
    assert collect_sorted_rows(
        windows_df, "window_end", "request_count", "late_count"
    ) == [
        (ago(minutes=55), 1, 0),
        (ago(minutes=5), 1, 2),
    ]
    assert caplog.messages == ["batch 1 has 2 requests for windows already closed"]


def test_running_stream_processes_new_files(spark, data_dir, settings):
    table = BatchTable(Store.of(spark, settings), totals.ARRIVAL_TOTALS)
    polling_settings = replace(settings, stream_interval=timedelta(seconds=0.2))

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while table.batch(batch_id).isEmpty():
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.1)

    append_feed_file(data_dir, "raw_events", [event()])
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            totals.stream_alert_check, spark, data_dir, polling_settings
        )
        try:
            wait_for_batch(0)
            append_feed_file(data_dir, "raw_events", [event()])
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_sorted_rows(table.read(), "request_count") == [(2,)]
