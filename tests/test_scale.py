"""Tests for query plan structure and data skew handling."""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from searchlens.jobs.event_log import maintain_event_log
from searchlens.jobs.ingest import ingest_request_log
from searchlens.operators import replay, rollups, skew, tallies
from searchlens.operators.freshness import with_index_state
from searchlens.operators.skew import salted_join, semi_join_null_safe, with_frequency
from searchlens.periods import HOUR, MINUTE
from searchlens.settings import DEFAULTS
from searchlens.sources.feeds import Feeds
from searchlens.views import REPORTS
from tests.building import (
    append_feed_file,
    ago,
    event,
    create_feed_df,
    request,
    requests,
)
from tests.comparing import (
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
    count_rows_per_file,
)


@pytest.fixture(scope="module")
def unassisted(spark):
    """Return a session with auto-broadcast and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.fixture
def small_tasks(spark):
    """Return a session with tiny AQE partitions, so a few thousand events need multiple tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    return session


def get_max_task_share(df) -> float:
    partition_counts = Counter(
        row[0] for row in collect_sorted_rows(df.select(spark_partition_id(), "*"))
    )
    return max(partition_counts.values()) / partition_counts.total()


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def round_trip_to_disk(df, directory):
    """Write to Parquet and read back, so Spark estimates size from the compressed files."""
    df.write.parquet(str(directory / "rows"))
    return df.sparkSession.read.parquet(str(directory / "rows"))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_broadcasts_and_repeated_parsing(
    unassisted, sample_dir, name
):
    plan = (
        REPORTS[name](unassisted, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Pandas|CartesianProduct|BroadcastNestedLoopJoin", plan)
    assert "BroadcastExchange" not in plan
    for json_column in ("attributes_json", "value_json"):
        assert len(re.findall(rf'"fields":\[, {json_column}', plan)) <= 1


def test_full_parse_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, capsys
):
    Feeds(spark, sample_dir).recent_requests().explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8000


def test_daily_volume_prunes_payload_columns(spark, sample_dir):
    plan = get_final_plan(REPORTS["daily_volume"](spark, sample_dir))
    assert "attributes_json" not in plan and "value_json" not in plan


def test_query_fingerprints_scan_and_shuffle_once(spark, sample_dir):
    plan = get_final_plan(REPORTS["query_fingerprints"](spark, sample_dir))
    assert (
        plan.count("FileScan") == plan.count("- Exchange hashpartitioning(digest") == 1
    )


def test_session_traces_use_hash_aggregation_without_sorting(spark, sample_dir):
    plan = get_final_plan(REPORTS["session_traces"](spark, sample_dir))
    assert "HashAggregate" in plan and "Sort" not in plan


def test_latencies_are_preaggregated_before_exploding_to_weeks(spark, sample_dir):
    plan = get_final_plan(REPORTS["approx_latency_percentiles"](spark, sample_dir))
    assert "partial_count" in plan.partition("Generate inline")[2]


def test_with_frequency_counts_hot_key_without_partition_skew(unassisted):
    id_col = col("id")
    text_col = when(id_col % 4 > 0, "hot").when(
        id_col % 8 > 0, (id_col % 800).cast("string")
    )
    frequency_df = with_frequency(
        unassisted.range(0, 8000, 1, 32).select(text_col.alias("t")), "t", "n"
    )
    rows = collect_sorted_rows(frequency_df)
    expected_counts = Counter(value for value, _ in rows)
    assert (len(rows), expected_counts["hot"], expected_counts[None]) == (
        8000,
        6000,
        1000,
    )
    assert all(count == expected_counts[value] for value, count in rows)
    assert get_max_task_share(frequency_df) < 0.3


def test_index_state_as_of_join_handles_frequent_polls(unassisted):
    rng = random.Random(1)
    period = DEFAULTS.last(2 * HOUR)
    timestamps = [ago(seconds=rng.randrange(3 * 3600) / 2) for _ in range(3000)]
    states = {
        ts: rng.choice(["ACTIVE", "FAILED", None]) for ts in sorted(timestamps[:2500])
    }
    polls = (
        {"check_timestamp": ts, "service_name": "shop", "indexing_state": state}
        for ts, state in states.items()
    )
    request_times = [ago(hours=2), *timestamps[2000:]]
    poll_times = list(states)
    result_df = with_index_state(
        requests(unassisted, map(request, request_times)),
        create_feed_df(unassisted, "freshness_log", polls),
        period,
    )
    state_history = [None, *states.values()]
    expected = (
        (ts, state_history[bisect_right(poll_times, ts)]) for ts in request_times
    )
    assert collect_sorted_rows(
        result_df, "event_timestamp", "indexing_state"
    ) == sort_rows(expected)


def test_salted_join_distributes_hot_key_and_preserves_rows(unassisted):
    join_key = when(col("id") % 4 > 0, 0).when(col("id") > 0, col("id"))
    facts_df = unassisted.range(8000).withColumn("key", join_key)
    lookup_df = unassisted.range(100).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    joined_df = salted_join(facts_df, lookup_df, ["key"], "left")
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(lookup_df, "key", "left"), "id", "key", "value"
    )
    assert get_max_task_share(joined_df) < 0.3


def test_semi_join_does_not_replicate_or_broadcast_large_compressed_key_set(
    spark, tmp_path
):
    callers_df = round_trip_to_disk(
        spark.range(300_000).withColumn("name", lit("a caller")), tmp_path
    )
    matched_df = semi_join_null_safe(
        callers_df, callers_df.where("id >= 10"), ["id", "name"]
    )
    assert not re.search("Broadcast|Generate|Expand", get_physical_plan(matched_df))
    assert matched_df.count() == 299_990


def test_broadcast_and_sort_merge_semi_joins_return_same_rows(spark, monkeypatch):
    left_df = requests(
        spark, (request(user_name=name) for name in ("ann", "ann", None, "", "bo"))
    )
    right_df = requests(
        spark, (request(user_name=name) for name in ("ann", "ann", None, "cy"))
    )
    expected = sort_rows([("ann",), ("ann",), (None,)])
    broadcast_df = semi_join_null_safe(left_df, right_df, ["service_name", "user_name"])
    assert (
        "BroadcastHashJoin" in get_physical_plan(broadcast_df)
        and collect_sorted_rows(broadcast_df, "user_name") == expected
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    sort_merge_df = semi_join_null_safe(
        left_df, right_df, ["service_name", "user_name"]
    )
    assert (
        "SortMergeJoin" in get_physical_plan(sort_merge_df)
        and collect_sorted_rows(sort_merge_df, "user_name") == expected
    )


def test_p95_check_ticks_are_deduplicated_across_services(spark):
    requests_df = requests(
        spark, (request(ago(minutes=58), service_name=f"s{n}") for n in range(50))
    )
    ticks = DEFAULTS.ticks(5 * MINUTE)
    checks_df = replay.get_p95_check_ticks(
        requests_df.withColumnRenamed("event_timestamp", "slot_start"), ticks
    )
    assert collect_sorted_rows(replay.with_tick_times(checks_df, ticks)) == [
        (ago(minutes=minutes),) for minutes in (55, 50, 45)
    ]


def test_only_large_groups_are_preaggregated(spark, monkeypatch):
    monkeypatch.setattr(tallies, "LARGE_GROUP", 3)
    requests_df = requests(
        spark, [request(user_name="ann")] * 3 + [request(user_name=None)] * 40
    )
    preaggregated_df = tallies.preaggregate_large_groups(
        requests_df, ["user_name"], ["query_text"]
    )
    expected = [("ann", 1)] * 3 + [(None, 40), (None, None)]
    assert collect_sorted_rows(preaggregated_df, "user_name", "requests") == sort_rows(
        expected
    )


def test_user_rollup_is_independent_of_preaggregation_threshold(spark, monkeypatch):
    rng = random.Random(2)
    input_rows = [
        request(
            user_name=rng.choice(["ann"] * 8 + ["bo", None]),
            role_name=rng.choice(["ann", "sales", None]),
            query_text=rng.choice(["a", "A", "", None, f"q{i}"]),
            response_time_ms=rng.choice([None, 5, i]),
            status_code=rng.choice([200, 500, None]),
        )
        for i in range(300)
    ]
    input_rows.append(
        request(
            user_name="cy", query_text=None, response_time_ms=None, status_code=None
        )
    )
    results = []
    for threshold in (0, 30, len(input_rows)):
        monkeypatch.setattr(tallies, "LARGE_GROUP", threshold)
        rollup_df = rollups.build_user_daily_rollup(requests(spark, input_rows))
        results.append(collect_sorted_rows(rollup_df))
    assert results[0] == results[1] == results[2]
    distinct_queries = {
        (row["user_name"], row["role_name"], row["query_text"]) for row in input_rows
    }
    query_counts = Counter(
        (user, role) for user, role, text in distinct_queries if text is not None
    )
    expected = {
        (user, role, query_counts[user, role]) for user, role, _ in distinct_queries
    }
    assert collect_sorted_rows(
        rollup_df, "user_name", "role_name", "unique_queries"
    ) == sort_rows(expected)


def test_user_volume_checks_shuffle_before_exploding_slots(unassisted):
    checks_df = replay.replay_user_volume_checks(
        requests(unassisted, [request()]), DEFAULTS.ticks(HOUR)
    )
    plan = get_physical_plan(checks_df)
    assert plan.index("Exchange hashpartitioning(user_name") > plan.index(
        "Generate inline"
    )


def test_ingest_splits_single_day_file_across_write_tasks(
    small_tasks, data_dir, settings
):
    append_feed_file(
        data_dir, "raw_events", [event(ago(seconds=n)) for n in range(1, 4001)]
    )
    assert ingest_request_log(small_tasks, data_dir, settings).count() == 4000
    assert max(count_rows_per_file(settings.store_dir).values()) < 2000


def test_event_log_splits_single_file_across_write_tasks(
    small_tasks, data_dir, settings
):
    append_feed_file(
        data_dir,
        "raw_events",
        [event(ago(seconds=n), name="OTHER") for n in range(60, 4060)],
    )
    assert maintain_event_log(small_tasks, data_dir, settings).count() == 4000
    assert max(count_rows_per_file(settings.store_dir).values()) < 2000


@pytest.mark.parametrize("events", [300, 900])
def test_rows_per_task_stay_bounded_for_compressible_events(
    small_tasks, data_dir, settings, events
):
    small_tasks.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    # Synthetic, highly compressible 4 kB events: 50 fill a partition when uncompressed.
    rows = [event(ago(seconds=60 + n), name="X" * 4000) for n in range(events)]
    append_feed_file(
        data_dir, "raw_events", [*rows, event(ago(days=3)), event(ago(days=3))]
    )
    assert maintain_event_log(small_tasks, data_dir, settings).count() == events + 2
    assert max(count_rows_per_file(settings.store_dir).values()) < 75
