"""Tests for latency, behavior, SLA and baseline metrics against hand-computed values."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from searchlens.operators import (
    baselines,
    behavior,
    executive,
    latency,
    rollups,
    slas,
    traffic,
)
from searchlens.periods import DAY
from searchlens.settings import DEFAULTS
from tests.building import ago, create_feed_df, request, requests
from tests.comparing import collect_as_map, collect_single_row, collect_sorted_rows


def test_percentiles_are_interpolated(spark):
    rows = [request(response_time_ms=ms) for ms in (100, 200, 300)]
    rows += [
        request(response_time_ms=400, status_code=500),
        request(response_time_ms=None),
    ]
    metrics_df = latency.service_hourly_metrics(requests(spark, rows))
    assert collect_sorted_rows(metrics_df) == [
        ("shop", ago(hours=1), 5, 250, 250, 385, 397, 400, 1, 20)
    ]


def test_latency_bucket_upper_bounds_are_inclusive(spark):
    requests_df = requests(
        spark, (request(response_time_ms=ms) for ms in (-1, 0, 500, 501, 5000, 5001))
    )
    assert collect_as_map(
        latency.latency_buckets(requests_df), "response_time_ms", "latency_bucket"
    ) == {
        500: "FAST (<500ms)",
        501: "LOW (500ms-1s)",
        5000: "HIGH (3-5s)",
        5001: "CRITICAL (>5s)",
    }


def test_latency_pivot_limits_to_latest_cells_before_dropping_null_services(spark):
    service_names = ("shop", "Shop", None)
    rows = (
        request(ago(hours=hours), service_name=name)
        for hours in (1, 2)
        for name in service_names
    )
    pivot_df = latency.latency_pivot(
        latency.latency_analysis(requests(spark, rows)), cells=4
    )
    assert collect_as_map(pivot_df, "hour_bucket", "p95_by_service") == {
        ago(hours=1): [("Shop", 100), ("shop", 100)],
        ago(hours=2): [("Shop", 100)],
    }


def test_top_queries_breaks_ties_by_ascending_query_text(spark):
    requests_df = requests(
        spark, (request(query_text=text) for text in ("b", "b", None, "a", "Z"))
    )
    ranks = collect_as_map(traffic.top_queries(requests_df, 3), "rank_no", "query_text")
    assert ranks == {1: "b", 2: "Z", 3: "a"}


def test_kpi_summary_formats_values_as_strings(spark):
    rows = [request(response_time_ms=10), request(response_time_ms=20, status_code=-1)]
    rows.append(request(ago(days=2), service_name="wiki", user_name="bob"))
    kpis_df = executive.kpi_summary(requests(spark, rows), DEFAULTS.as_of)
    assert collect_as_map(kpis_df, "metric_name", "metric_value") == {
        "TOTAL_REQUESTS_7D": "3",
        "UNIQUE_USERS_7D": "2",
        "ERROR_RATE_24H": "50.00",
        "P95_LATENCY_24H": "20",
        "ACTIVE_SERVICES": "1",
    }


def test_high_frustration_requires_repeated_queries_in_short_window(spark):
    offsets = {
        "once": [0],
        "twice": [0, 1],
        "slow": [0, 0, 0, 0, 300],
        "hasty": [0, 0, 0, 0, 299],
    }
    rows = (
        request(ago(seconds=offset), user_name=user)
        for user in offsets
        for offset in offsets[user]
    )
    signals_df = behavior.frustration_signals(requests(spark, rows))
    assert collect_as_map(signals_df, "user_name", "frustration_level") == {
        "twice": "NORMAL",
        "slow": "MODERATE_FRUSTRATION",
        "hasty": "HIGH_FRUSTRATION",
    }


def test_abuse_detection_classifies_by_peak_rate_then_total_volume(spark):
    requests_per_minute = {
        "calm": [50],
        "steady": [40, 40],
        "fast": [100, 1],
        "flood": [101],
    }
    rows = [
        request(ago(minutes=minute), user_name=user)
        for user, counts in requests_per_minute.items()
        for minute, count in enumerate(counts)
        for _ in range(count)
    ]
    classified_df = behavior.abuse_detection(requests(spark, rows), sustained_over=50)
    assert collect_as_map(classified_df, "user_name", "abuse_classification") == {
        "calm": "NORMAL",
        "steady": "SUSTAINED_HIGH_VOLUME",
        "fast": "HIGH_RATE",
        "flood": "CRITICAL_ABUSE",
    }


def create_sla_targets_df(spark, *rows):
    columns = ("service_name", "sla_metric", "threshold_value")
    return create_feed_df(spark, "slas", (dict(zip(columns, row)) for row in rows))


def test_sla_is_breached_only_strictly_above_threshold(spark):
    targets_df = create_sla_targets_df(
        spark,
        ("shop", "p95_latency_ms", 99.0),
        ("shop", "p95_latency_ms", 100.0),
        ("wiki", "p95_latency_ms", 1.0),
    )
    compliance_df = slas.sla_compliance(
        requests(spark, [request()]), targets_df, unmeasured="NO_DATA"
    )
    statuses = collect_as_map(compliance_df, "threshold_value", "sla_status")
    assert statuses == {99: "BREACHED", 100: "COMPLIANT", 1: "NO_DATA"}


def test_empty_or_compliant_hour_ends_breach_episode(spark):
    latency_by_hour = {7: 300, 6: 500, 5: 10, 4: 400, 2: 600}
    requests_df = requests(
        spark,
        (
            request(ago(hours=n), response_time_ms=ms)
            for n, ms in latency_by_hour.items()
        ),
    )
    episodes_df = slas.sla_breach_episodes(
        requests_df, create_sla_targets_df(spark, ("shop", "p99_latency_ms", 200.0))
    )
    assert collect_sorted_rows(
        episodes_df, "episode_start", "episode_end", "worst_value"
    ) == [
        (ago(hours=7), ago(hours=5), 500),
        (ago(hours=4), ago(hours=3), 400),
        (ago(hours=2), ago(hours=1), 600),
    ]


def test_error_budget_flags_high_burn_rate_before_exhaustion(spark):
    rows = [request(ago(days=5))] * 18 + [request(), request(status_code=500)]
    targets_df = create_sla_targets_df(
        spark, ("shop", "error_rate_pct", 10.0), ("shop", "error_rate_pct", 30.0)
    )
    budgets_df = slas.compute_error_budgets(
        requests(spark, rows), targets_df, DEFAULTS.last(DAY)
    )
    assert collect_sorted_rows(budgets_df) == [("shop", 10, 20, 1, 2, 50, 5, "BURNING")]


def test_volume_anomalies_use_same_hour_of_previous_days_as_baseline(spark):
    current_counts = {"NORMAL": 14, "WARNING": 16, "ANOMALY": 3}
    rows = [
        request(ago(days=day, minutes=30), service_name=name)
        for name, count in current_counts.items()
        for day, volume in enumerate([count, 8, 10, 12])
        for _ in range(volume)
    ]
    rows.append(request(service_name="INSUFFICIENT_DATA"))
    anomalies_df = baselines.volume_anomalies(requests(spark, rows), DEFAULTS.as_of)
    statuses = collect_as_map(anomalies_df, "service_name", "anomaly_status")
    assert statuses == {name: name for name in (*current_counts, "INSUFFICIENT_DATA")}


def test_silent_service_is_flagged_only_when_current_gap_is_longest(spark):
    hours_ago = {"stopped": [5, 6, 8], "nightly": [5, 29], "new": [9]}
    rows = (
        request(ago(hours=n), service_name=name)
        for name in hours_ago
        for n in hours_ago[name]
    )
    silent_services_df = baselines.silent_services(
        requests(spark, rows), DEFAULTS.as_of
    )
    assert collect_sorted_rows(silent_services_df.drop("last_request")) == [
        ("new", 8, None, False),
        ("nightly", 4, 23, False),
        ("stopped", 4, 1, True),
    ]


def test_forecast_is_clamped_at_zero_and_null_with_one_day_of_history(spark):
    rows = [request(ago(days=2))] * 7 + [request()] * 3

    def compute_forecast(history_rows):
        forecast_df = baselines.volume_forecast(
            requests(spark, history_rows), DEFAULTS.as_of, days=2
        )
        return list(
            collect_as_map(
                forecast_df, "forecast_date", "predicted_daily_requests"
            ).values()
        )

    assert compute_forecast(rows) == pytest.approx([1, 0])
    assert compute_forecast(rows[:7]) == [None, None]


def test_week_over_week_growth_skips_empty_weeks(spark):
    rows = [request(ago(weeks=2))] * 3 + [request()] * 2
    trend_df = traffic.adoption_trend(requests(spark, rows))
    growth = collect_as_map(trend_df, "week_start", "wow_growth_pct")
    assert growth == {date(2025, 10, 20): None, date(2025, 11, 3): -33.33}


def test_weekly_summary_averages_daily_means_and_sums_daily_users(spark):
    rows = [request(response_time_ms=100)] * 3 + [
        request(ago(days=1), response_time_ms=201)
    ]
    daily_df = rollups.build_daily_service_summary(
        rollups.compute_hourly_metrics(requests(spark, rows))
    )
    weekly_row = collect_single_row(rollups.weekly_service_summary(daily_df))
    assert (weekly_row["avg_latency_ms"], weekly_row["weekly_active_users"]) == (
        150.5,
        2,
    )


def test_rollup_drift_detects_late_arriving_events(spark):
    on_time_rows = [request(ago(days=day)) for day in (1, 2, 3)]
    rollup_df = rollups.build_user_daily_rollup(requests(spark, on_time_rows))
    requests_df = requests(spark, [request(), *on_time_rows[:2], request(ago(days=2))])
    today = date(2025, 11, 5)
    assert collect_as_map(
        rollups.rollup_drift(requests_df, rollup_df), "metric_date", "drift_status"
    ) == {
        today - timedelta(days): status
        for days, status in enumerate(
            ["NOT_STORED", "MATCHED", "DIFFERS", "NOT_LOGGED"]
        )
    }
