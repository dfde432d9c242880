"""Tests for one-hour alert replays, baselines and SLA targets against hand-computed rows."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest

from searchlens.catalog import ALL_ENTRY_POINTS
from tests.building import ABSENT, AS_OF, ago, event, write_feeds
from tests.comparing import collect_sorted_rows

HALF_PAST = ago(minutes=30)


@pytest.fixture
def replayed(spark, data_dir, settings):
    def run_entry_point(name, since=ago(hours=1), **feeds):
        write_feeds(data_dir, **feeds)
        return collect_sorted_rows(
            ALL_ENTRY_POINTS[name](
                spark, data_dir, replace(settings, monitoring_start=since)
            )
        )

    return run_entry_point


def test_spike_alerts_fire_only_above_thresholds(replayed):
    events = [event(ago(minutes=60), latency=3001)] * 5 + [
        event(ago(minutes=60), latency=3000)
    ]
    events += [event(ago(minutes=55), latency=3001)] * 6
    events += [event(ago(minutes=40), status=ABSENT)] * 11
    events += [event(ago(minutes=25))] * 19 + [event(ago(minutes=25), status=500)]
    events += [event(ago(minutes=10), status=500)] * 10 + [
        event(ago(minutes=5)),
        event(AS_OF),
    ]
    assert replayed("alert_spike_replay", raw_events=events) == [
        ("error_spike", ago(minutes=35), 100, 11),
        ("error_spike", ago(minutes=5), 100, 10),
        ("guarded_error_spike", AS_OF, 1000 / 11, 11),
        ("latency_spike", ago(minutes=50), 6, 6),
    ]


def test_volume_alert_compares_against_six_day_total_divided_by_24(replayed):
    events = [event(ago(days=7), service=None)] * 8 + [
        event(ago(days=1, minutes=30))
    ] * 8
    events += [event(ago(hours=1))] * 2 + [event(AS_OF)]
    assert replayed("alert_volume_replay", raw_events=events) == [
        (HALF_PAST, 2, 8, 1, True, False),
        (AS_OF, 2, 16, 2, False, False),
    ]


def test_seasonal_baseline_includes_partial_oldest_hour_on_half_hour_check(replayed):
    events = [event(ago(weeks=4, minutes=31))] * 50 + [event(ago(weeks=4, minutes=30))]
    events += [event(ago(weeks=1, hours=1), service=None)] * 3 + [
        event(ago(hours=1))
    ] * 7
    # Hourly counts of 1 and 3 give a threshold of mean + 3 * stddev = 2 + 3 * 1.41.
    assert replayed("alert_seasonal_volume_replay", raw_events=events) == [
        (HALF_PAST, 7, 2, 6, True),
        (AS_OF, 7, 0, None, False),
    ]


def test_null_user_can_trigger_abuse_alert_but_sorts_last_in_ties(replayed):
    events = [
        event(ago(minutes=66), user=None),
        *[event(ago(minutes=64), user=None)] * 9999,
    ]
    events += [event(HALF_PAST, user=name) for name in (None, "ann", "Zed")]
    assert replayed("alert_user_volume_replay", ago(minutes=8), raw_events=events) == [
        (ago(minutes=6), None, 10_001, 1, True),
        (ago(minutes=4), None, 10_000, 0, False),
        (ago(minutes=2), "Zed", 1, 0, False),
        (AS_OF, "Zed", 1, 0, False),
    ]


def test_index_remains_stale_until_next_poll(replayed):
    polls = [(ago(days=9), None, "active"), (ago(minutes=40), None, "ACTIVE")]
    polls += [(AS_OF, "shop", state) for state in ("ACTIVE", "FAILED", "FAILED", None)]
    columns = ("check_timestamp", "service_name", "indexing_state")
    snapshots = [dict(zip(columns, poll)) for poll in polls]
    assert replayed("alert_stale_index_replay", freshness_log=snapshots) == [
        (ago(minutes=50), None, "active", ago(days=9)),
        (AS_OF, "shop", "FAILED", AS_OF),
    ]


def test_daily_cost_alert_fires_above_ten_credits_and_resets_at_midnight(replayed):
    credit_usage = [(18, 5), (18, 5), (17, 1), (1, 12), (0, 50)]
    metering = [
        {
            "start_time": ago(hours=hours),
            "warehouse_name": name,
            "credits_used": Decimal(credits),
        }
        for hours, credits in credit_usage
        for name in ("monitor_wh", None)
    ]
    assert replayed("alert_daily_cost_replay", ago(days=1), metering=metering) == [
        (ago(hours=16), 11, 1),
        (AS_OF, 12, 2),
    ]


def test_silence_alert_resolves_on_request_and_fires_after_thirty_idle_minutes(
    replayed,
):
    events = [event(ago(minutes=45), service=None, status=500)] * 2 + [
        event(name="RERANK")
    ]
    assert replayed("alert_silence_replay", raw_events=events) == [
        (ago(minutes=45), None, 1),
        (AS_OF, ago(minutes=45), 2),
    ]


def test_volume_baseline_excludes_empty_hours_and_last_day(replayed):
    events = [event(ago(weeks=4)), event(ago(weeks=4, seconds=1)), event(ago(days=1))]
    events += [event(ago(weeks=2), service=None)] * 2 + [event(ago(days=3))]
    # Hourly counts of 1 and 2 give a mean of 1.5, a stddev of 0.71 and a threshold of 3.62.
    assert replayed("volume_baseline", raw_events=events) == [
        (0, 15, 1, None, 1),
        (3, 15, 2, 1, 4),
    ]


def test_sla_breach_requires_value_above_non_null_threshold(replayed):
    thresholds = [
        ("error_rate_pct", 50.0),
        ("error_rate_pct", None),
        *[("p95_latency_ms", 93.9)] * 2,
    ]
    slas = [
        {"service_name": service, "sla_metric": metric, "threshold_value": threshold}
        for metric, threshold in thresholds
        for service in ("shop", None)
    ]
    events = [event(ago(hours=1), latency=99), event(latency=None, status=None)]
    events.append(event(service=None))
    expected_breach = ("shop", "p95_latency_ms", 93.9, None, 94, "BREACHED")
    assert (
        replayed("sla_breaches", raw_events=events, slas=slas) == [expected_breach] * 2
    )


def test_silent_services_includes_service_inactive_for_over_a_month(replayed):
    events = [event(ago(days=31)), event(ago(days=31, hours=3)), event(service=None)]
    assert replayed("silent_services", raw_events=events) == [
        ("shop", ago(days=31), 743, 2, True)
    ]
