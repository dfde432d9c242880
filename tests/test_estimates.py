"""Tests that validate sketches against exact results and the volume model against holdout data."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from searchlens import Period
from searchlens.jobs import volume_model as model_jobs
from searchlens.operators import sketches, volume_model
from searchlens.plans import latency, traffic
from searchlens.sources.feeds import Feeds
from tests.awkward_feeds import generate_edge_case_feeds
from tests.building import append_feed_file, ago, event, create_df, write_feeds
from tests.comparing import (
    assert_same_rows,
    collect_as_map,
    collect_records,
    collect_sorted_rows,
)

TRAINING_PERIOD = Period.of_days(date(2025, 9, 24), date(2025, 10, 28))
HOLDOUT_PERIOD = Period.of_days(date(2025, 10, 29), date(2025, 11, 4))


@pytest.fixture(scope="module")
def crowded(spark, tmp_path_factory) -> tuple[str, list[dict]]:
    """Write edge-case events plus more distinct values than a sketch can represent exactly.

    Return the data directory and the parsed requests.
    """
    rng = random.Random(1)
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    append_feed_file(
        data_dir, "raw_events", generate_edge_case_feeds(seed=4)["raw_events"]
    )
    append_feed_file(
        data_dir,
        "raw_events",
        [event(service="mute", user=None, query=None, latency=None)],
    )
    for _ in range(3):
        random_events = (
            event(
                ago(days=rng.choice([1, 2, 6])),
                user=f"user {rng.randrange(9000)}",
                query=f"text {int(rng.paretovariate(0.1))}",
                latency=int(rng.lognormvariate(7, 2)),
            )
            for _ in range(10_000)
        )
        append_feed_file(data_dir, "raw_events", random_events)
    return data_dir, collect_records(
        Feeds(spark, data_dir).requests().drop("raw_event")
    )


def group_by_period(requests: list[dict]) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in requests:
        day = row["event_timestamp"].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for grain, start in period_starts.items():
            groups[grain, start, row["service_name"]].append(row)
    return groups


def test_approx_percentiles_are_within_rank_error(spark, crowded):
    data_dir, requests = crowded
    groups = group_by_period(
        [row for row in requests if row["response_time_ms"] is not None]
    )
    estimates = collect_sorted_rows(latency.approx_latency_percentiles(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for *key, count, p50, p95, p99 in estimates:
        latencies = sorted(row["response_time_ms"] for row in groups[tuple(key)])
        assert count == len(latencies)
        assert latencies[0] <= p50 <= p95 <= p99 <= latencies[-1]
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert bisect_right(latencies, estimate) >= (quantile - 0.001) * count - 1
            assert bisect_left(latencies, estimate) <= (quantile + 0.001) * count + 1


def test_approx_distinct_counts_are_within_five_percent(spark, crowded):
    data_dir, requests = crowded
    groups = group_by_period(requests)
    estimates = collect_sorted_rows(traffic.approx_active_users(spark, data_dir))
    assert Counter(row[:3] for row in estimates) == Counter(groups.keys())
    for *key, count, distinct_users, distinct_queries in estimates:
        rows = groups[tuple(key)]
        assert count == len(rows)
        for estimate, column in (
            (distinct_users, "user_name"),
            (distinct_queries, "query_text"),
        ):
            assert estimate == pytest.approx(
                len({row[column] for row in rows} - {None}), rel=0.05
            )


def assert_finds_frequent_texts(
    result_df, texts: list[str | None], min_support: float
) -> None:
    exact_counts = Counter(text for text in texts if text is not None)
    threshold = min_support * exact_counts.total()
    estimates = collect_as_map(result_df, "query_text", "estimated_requests")
    assert set(collect_sorted_rows(result_df, "total_queries")) == {
        (exact_counts.total(),)
    }
    assert {
        text for text, count in exact_counts.items() if count >= threshold
    } <= estimates.keys()
    for text, estimate in estimates.items():
        assert exact_counts[text] >= threshold / 2
        assert abs(estimate - exact_counts[text]) <= threshold / 4


def test_finds_frequent_queries_in_edge_case_data(spark, crowded):
    data_dir, requests = crowded
    result_df = traffic.approx_frequent_queries(spark, data_dir)
    assert_finds_frequent_texts(
        result_df, [row["query_text"] for row in requests], 0.001
    )


@pytest.mark.parametrize("tasks", [1, 5])
def test_finds_frequent_queries_despite_long_tail(spark, tasks):
    texts = ["early"] * 200 + ["too rare"] * 99 + [None] * 500
    texts += [f"rare {n}" for n in range(19_501)] + [""] * 200
    df = create_df(spark, ({"query_text": text} for text in texts), "query_text string")
    df = df.coalesce(1) if tasks == 1 else df.repartition(tasks)
    assert_finds_frequent_texts(sketches.approx_frequent_queries(df, 0.01), texts, 0.01)


def test_empty_event_log_produces_no_estimates(spark, data_dir, settings):
    write_feeds(data_dir)
    for entry_point in (
        latency.approx_latency_percentiles,
        traffic.approx_active_users,
        traffic.approx_frequent_queries,
        model_jobs.learned_volume_anomalies,
    ):
        assert collect_sorted_rows(entry_point(spark, data_dir, settings)) == []


def test_model_learns_trend_and_seasonality_despite_spike(spark):
    def compute_baseline(day: date) -> float:
        return (
            50_000
            * 1.01 ** (day - TRAINING_PERIOD.first_day).days
            * (0.4 if day.weekday() > 4 else 1)
        )

    anomaly_factors = {
        date(2025, 10, 8): 20,
        date(2025, 10, 30): 2,
        date(2025, 11, 3): 0,
    }
    days = [TRAINING_PERIOD.first_day + timedelta(n) for n in range(42)]
    rows = (
        {
            "service_name": "shop",
            "day_bucket": day,
            "daily_requests": round(
                compute_baseline(day) * anomaly_factors.get(day, 1)
            ),
        }
        for day in days
        if anomaly_factors.get(day) != 0
    )
    daily_df = create_df(spark, rows, model_jobs.DAILY_REQUESTS.schema)
    model = volume_model.fit(daily_df, TRAINING_PERIOD)
    scored_rows = collect_records(
        volume_model.flag_anomalies(model, daily_df, HOLDOUT_PERIOD)
    )
    assert [row["day_bucket"] for row in scored_rows] == days[35:]
    for row in scored_rows:
        assert row["expected_requests"] == pytest.approx(
            compute_baseline(row["day_bucket"]), rel=0.15
        )
        assert row["is_anomaly"] == (row["day_bucket"] in anomaly_factors)


def test_holdout_data_does_not_leak_into_stored_model(spark, data_dir, settings):
    append_feed_file(
        data_dir, "raw_events", generate_edge_case_feeds(seed=5)["raw_events"]
    )
    append_feed_file(
        data_dir, "raw_events", [event(datetime(2025, 9, 24), service="once")]
    )
    forecast = model_jobs.learned_volume_forecast(spark, data_dir, settings)
    forecast_before = collect_sorted_rows(forecast.drop("actual_requests"))
    assert Counter(row[0] for row in forecast_before) == dict.fromkeys(
        ["", "Shop", "büro", "once", "shop", "wiki"], 7
    )
    assert all(
        0 <= lower <= predicted <= upper < math.inf
        for *_, predicted, lower, upper in forecast_before
    )

    spike_events = [
        event(datetime(2025, 10, 29), service=name) for name in ("once", "unseen")
    ]
    append_feed_file(data_dir, "raw_events", spike_events * 100)
    scored_df = model_jobs.score_with_stored_model(
        spark, data_dir, settings, HOLDOUT_PERIOD
    )
    assert ("once", 100) in collect_sorted_rows(
        scored_df.where("is_anomaly"), "service_name", "daily_requests"
    )
    original_scores = collect_sorted_rows(scored_df)

    retrained_scores = model_jobs.learned_volume_anomalies(spark, data_dir, settings)
    assert_same_rows(collect_sorted_rows(retrained_scores), original_scores)
    forecast_after = model_jobs.forecast_from_stored_model(
        spark, settings, HOLDOUT_PERIOD
    )
    assert_same_rows(collect_sorted_rows(forecast_after), forecast_before)


def test_model_beats_mean_baseline_and_flags_few_anomalies_on_sample_data(
    spark, sample_dir, settings
):
    forecasts = collect_records(
        model_jobs.learned_volume_forecast(spark, sample_dir, settings)
    )
    training_counts = (
        Feeds(spark, sample_dir)
        .requests(TRAINING_PERIOD)
        .groupBy("service_name")
        .count()
    )
    totals = collect_as_map(training_counts, "service_name", "count")
    model_error = sum(
        abs(row["actual_requests"] - row["predicted_requests"]) for row in forecasts
    )
    baseline_error = sum(
        abs(row["actual_requests"] - totals[row["service_name"]] / 35)
        for row in forecasts
    )
    assert model_error <= 0.95 * baseline_error
    in_interval_count = sum(
        row["lower_bound"] <= row["actual_requests"] <= row["upper_bound"]
        for row in forecasts
    )
    assert 0.92 <= in_interval_count / len(forecasts) <= 0.98

    scored_df = model_jobs.score_with_stored_model(
        spark, sample_dir, settings, HOLDOUT_PERIOD
    )
    assert 0 < scored_df.where("is_anomaly").count() <= 0.1 * len(forecasts)
