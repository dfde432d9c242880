"""Tests for alert conditions, cooldowns and outbox writes."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, timedelta
from decimal import Decimal

import pytest

from searchlens import Ticks
from searchlens.jobs import alerts, index_log, notifications
from searchlens.jobs.alert_definitions import ADVISORY_ALERTS, STANDING_ALERTS
from searchlens.operators import cooldown
from searchlens.periods import MINUTE, as_utc
from searchlens.sources.tables import Store
from tests.building import (
    AS_OF,
    START_TIME,
    append_feed_file,
    ago,
    event,
    create_df,
    write_feeds,
)
from tests.comparing import assert_matches_sql, collect_sorted_rows, count_rows_per_file
from tests.stopping import SimulatedCrash, stop_before_changing


def build_threshold_feeds(over: int) -> dict[str, list[dict]]:
    """Build feeds exactly at the alert thresholds (``over=0``) or just above them (``over=1``)."""
    recent_events = [event(ago(minutes=1), service="slow", latency=3001)] * (5 + over)
    recent_events += [event(ago(minutes=2), status=500)] * (5 + over)
    recent_events += [event(ago(minutes=3))] * (100 - len(recent_events))
    earlier_events = [event(ago(minutes=40))] * (9900 + over) + [
        event(ago(weeks=1))
    ] * 10_000
    return {
        "raw_events": recent_events + earlier_events,
        "freshness_log": [
            {"check_timestamp": ago(hours=2), "indexing_state": "FAILED"},
            {
                "check_timestamp": ago(hours=1),
                "indexing_state": "active" if over else "ACTIVE",
            },
        ],
        "rollup_archive": [{"metric_date": date(2025, 11, 4 - over)}],
        "check_results": [
            {
                "test_suite_run_id": "run",
                "passed": None if over else True,
                "executed_at": AS_OF,
            }
        ],
        "metering": [
            {
                "start_time": ts,
                "warehouse_name": "monitor_wh",
                "credits_used": Decimal(10 + over),
            }
            for ts in (ago(hours=15), ago(hours=16))
        ],
    }


def get_fired_alerts(sweep_df):
    return {
        name
        for name, has_fired in collect_sorted_rows(sweep_df, "alert_name", "fired")
        if has_fired
    }


def test_no_alert_fires_at_threshold(spark, data_dir, settings):
    write_feeds(data_dir, **build_threshold_feeds(over=0))
    assert get_fired_alerts(alerts.alert_sweep(spark, data_dir, settings)) == set()


def test_alerts_above_threshold_are_written_to_outbox_once(spark, data_dir, settings):
    write_feeds(data_dir, **build_threshold_feeds(over=1))
    expected = set(STANDING_ALERTS) - {"silence"}
    for _ in range(2):
        assert (
            get_fired_alerts(alerts.alert_sweep(spark, data_dir, settings)) == expected
        )
    outbox = Store.of(spark, settings).table(alerts.OUTBOX).read()
    assert collect_sorted_rows(outbox, "alert_name", "fired_at") == [
        (name, AS_OF) for name in sorted(expected)
    ]

    evidence = collect_sorted_rows(
        alerts.alert_evidence(spark, data_dir, settings), "alert_name", "entity"
    )
    assert {name for name, _ in evidence} == expected | set(ADVISORY_ALERTS)
    assert {("user_abuse", "ann"), ("service_p95", "slow")} <= set(evidence)


def test_silence_alert_ignores_non_request_events(spark, data_dir, settings):
    write_feeds(data_dir, raw_events=[event(ago(days=3)), event(name="RERANK")])
    assert get_fired_alerts(alerts.alert_sweep(spark, data_dir, settings)) == {
        "silence",
        "monitoring_stale",
    }


def test_freshness_check_deduplicates_polls_and_stale_index_alerts(
    spark, data_dir, settings
):
    poll = {
        "check_timestamp": ago(hours=2),
        "service_name": None,
        "indexing_state": "ACTIVE",
    }
    store = Store.of(spark, settings)
    write_feeds(data_dir, freshness_log=[poll, poll])
    alerts.index_freshness_check(spark, data_dir, settings)
    assert collect_sorted_rows(store.table(alerts.OUTBOX).read()) == []

    append_feed_file(data_dir, "freshness_log", [poll | {"indexing_state": "FAILED"}])
    for _ in range(2):
        statuses = alerts.index_freshness_check(spark, data_dir, settings)
    assert collect_sorted_rows(statuses, "freshness_status") == [("STALE",)]
    assert store.table(index_log.FRESHNESS_LOG).read().count() == 2
    assert collect_sorted_rows(store.table(alerts.OUTBOX).read()) == [
        ("stale_index", AS_OF, 1, 0)
    ]


def test_incremental_run_reads_only_new_polls_and_affected_partitions(
    spark, data_dir, settings
):
    def build_poll(days_ago, service):
        return {
            "check_timestamp": ago(days=days_ago),
            "service_name": service,
            "indexing_state": "X",
        }

    first_file = append_feed_file(
        data_dir, "freshness_log", [build_poll(9, "old"), build_poll(3, "shop")]
    )
    alerts.index_freshness_check(spark, data_dir, settings)
    log_table = Store.of(spark, settings).table(index_log.FRESHNESS_LOG)
    for file in (first_file, min(count_rows_per_file(log_table.path))):
        file.write_text("made up for the test: no longer Parquet")

    append_feed_file(
        data_dir,
        "freshness_log",
        [build_poll(3, "shop"), build_poll(3, "late"), build_poll(0, "shop")],
    )
    statuses = alerts.index_freshness_check(spark, data_dir, settings)
    latest_polls = [("late", ago(days=3)), ("old", ago(days=9)), ("shop", AS_OF)]
    assert (
        collect_sorted_rows(statuses, "service_name", "check_timestamp") == latest_polls
    )
    assert log_table.read(settings.recent).count() == 3


def test_cooldown_matches_tick_by_tick_simulation(spark):
    rng = random.Random(1)
    ticks = Ticks(as_utc(START_TIME), as_utc(START_TIME) + 300 * MINUTE, 5 * MINUTE)
    signals = {
        f"alert{n}": {tick for tick in range(1, 61) if rng.random() < n / 40}
        for n in range(41)
    }
    expected_firings, expected_states = [], []
    for name, signal_ticks in signals.items():
        last_fired = None
        last_resolved = None
        state = None
        count = 0
        for tick in range(1, 61):
            tick_time = START_TIME + tick * 5 * MINUTE
            if tick not in signal_ticks:
                if state == "FIRING":
                    last_resolved, state = tick_time, "RESOLVED"
            elif not last_fired or tick_time - last_fired >= 15 * MINUTE:
                last_fired = tick_time
                state = "FIRING"
                count = count + 1
                expected_firings.append((name, tick_time, count))
        if count:
            expected_states.append((name, last_fired, last_resolved, state, count))

    rows = (
        {"alert_name": name, "tick": tick} for name in signals for tick in signals[name]
    )
    actual = cooldown.apply_cooldown(
        create_df(spark, rows, "alert_name string, tick long"), ticks
    )
    assert collect_sorted_rows(
        actual, "alert_name", "fired_at", "fire_count"
    ) == sorted(expected_firings)
    assert collect_sorted_rows(cooldown.get_alert_states(actual)) == sorted(
        expected_states
    )


@pytest.fixture
def incident(data_dir):
    """Write errors that meet the alert condition at minutes 0, 10, 20, 30, 35 and 40 of the last hour."""
    minutes = (0, 10, 20, 30, 35, 40)
    errors = [event(ago(minutes=61 - minute), status=500) for minute in minutes]
    return write_feeds(data_dir, raw_events=errors)


def test_later_runs_resume_from_stored_state(spark, incident, settings):
    for minutes in (48, 23, 23, 0):
        run_settings = replace(settings, as_of=ago(minutes=minutes))
        outbox = notifications.alert_cooldown_outbox(spark, incident, run_settings)
    start = ago(hours=1)
    assert collect_sorted_rows(outbox, "fired_at", "fire_count") == [
        (start + timedelta(minutes=minute), count)
        for count, minute in enumerate((0, 20, 35), 1)
    ]
    state = Store.of(spark, settings).table(notifications.ALERT_STATE).read()
    assert collect_sorted_rows(state) == [
        ("error_spike", ago(minutes=25), ago(minutes=15), "RESOLVED", 3)
    ]


def test_late_error_fires_unless_within_cooldown_of_sent_alert(
    spark, data_dir, settings
):
    append_feed_file(data_dir, "raw_events", [event(ago(minutes=11), status=500)])
    notifications.alert_cooldown_outbox(
        spark, data_dir, replace(settings, as_of=ago(minutes=10))
    )
    late_events = [
        event(ago(minutes=age), status=500, delay=(age - 6) * MINUTE)
        for age in (41, 21)
    ]
    append_feed_file(data_dir, "raw_events", late_events)
    for _ in range(2):
        outbox = notifications.alert_cooldown_outbox(spark, data_dir, settings)
        firings = collect_sorted_rows(outbox, "fire_count", "fired_at")
        assert firings == [(1, ago(minutes=10)), (2, ago(minutes=40))]
    state = Store.of(spark, settings).table(notifications.ALERT_STATE).read()
    assert collect_sorted_rows(state) == [
        ("error_spike", ago(minutes=10), ago(minutes=5), "RESOLVED", 2)
    ]


def test_crash_between_outbox_and_state_writes_does_not_duplicate_alerts(
    spark, incident, settings
):
    with stop_before_changing(notifications.ALERT_STATE), pytest.raises(SimulatedCrash):
        notifications.alert_cooldown_outbox(spark, incident, settings)
    outbox = notifications.alert_cooldown_outbox(spark, incident, settings)
    assert assert_matches_sql(outbox, "alert_cooldown_outbox", incident) == 3
