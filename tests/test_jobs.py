"""Tests for batch jobs against an existing store: reruns, partial backfills and crash recovery."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from searchlens.jobs import configuration, event_log, ingest, publishing, rollups
from searchlens.operators.sla_edits import diff_slas
from searchlens.sources.feeds import Feeds
from searchlens.sources.tables import Store
from tests.awkward_feeds import generate_edge_case_feeds
from tests.building import append_feed_file, ago, event, create_feed_df, write_feeds
from tests.comparing import sort_rows, collect_sorted_rows, count_rows_per_file
from tests.stopping import SimulatedCrash, stop_after_changing, stop_before_changing


def november(day: int) -> date:
    return date(2025, 11, day)


def build_archive_rows(*days: date) -> list[dict]:
    return [{"metric_date": day, "total_requests": 99} for day in days]


def test_nightly_rollup_overwrites_target_date_after_crash(spark, data_dir, settings):
    archive = build_archive_rows(november(2), november(3), november(3), november(4))
    write_feeds(data_dir, raw_events=[event(ago(days=1))] * 2, rollup_archive=archive)
    columns = ("metric_date", "total_requests")

    initial_df = rollups.nightly_user_rollup(spark, data_dir, settings, november(2))
    remaining_rows = [(november(3), 99), (november(3), 99), (november(4), 99)]
    assert collect_sorted_rows(initial_df, *columns) == remaining_rows

    with stop_before_changing(rollups.USER_DAILY), pytest.raises(SimulatedCrash):
        rollups.nightly_user_rollup(spark, data_dir, settings)
    assert (
        collect_sorted_rows(
            Store.of(spark, settings).table(rollups.USER_DAILY).read(), *columns
        )
        == remaining_rows
    )

    for _ in range(2):
        rollup_df = rollups.nightly_user_rollup(spark, data_dir, settings)
        assert collect_sorted_rows(rollup_df, *columns) == [
            (november(3), 99),
            (november(3), 99),
            (november(4), 2),
        ]


def test_nightly_rollup_writes_one_partition_and_purge_deletes_expired_data(
    spark, data_dir, settings
):
    archive = build_archive_rows(date(2023, 11, 4), november(3), november(4))
    write_feeds(data_dir, raw_events=[event(ago(days=1))], rollup_archive=archive)
    table_path = Store.of(spark, settings).path(rollups.USER_DAILY.name)
    rollups.rollup_retention_purge(spark, data_dir, settings)
    counts_before = count_rows_per_file(table_path)
    rollups.nightly_user_rollup(spark, data_dir, settings)
    new_files = count_rows_per_file(table_path).keys() - counts_before.keys()
    assert [file.parent.name for file in new_files] == ["metric_date=2025-11-04"]
    stored_rows = collect_sorted_rows(
        spark.read.parquet(table_path), "metric_date", "total_requests"
    )
    assert stored_rows == [(november(3), 99), (november(4), 1)]
    assert sum(count_rows_per_file(table_path).values()) == 2


def test_event_log_loads_events_exactly_once_after_crash(spark, data_dir, settings):
    first_batch = [event(ago(days=5)), event(ago(days=3), name="RERANK")]
    second_batch = [
        event(ago(days=4), delay=timedelta(days=3)),
        *[event(ago(hours=30))] * 2,
    ]
    write_feeds(
        data_dir,
        raw_events=[*first_batch, *second_batch, event(), event(ago(minutes=0))],
    )

    def run_job(days_ago, days=90):
        run_settings = replace(settings, as_of=ago(days=days_ago))
        return event_log.maintain_event_log(spark, data_dir, run_settings, days)

    unchanged_file = max(run_job(2).inputFiles())
    with stop_after_changing(event_log.STORED_LOG), pytest.raises(SimulatedCrash):
        run_job(1)
    for _ in range(2):
        log_df = run_job(0, days=4)
        assert collect_sorted_rows(log_df, "event_date", "loaded_at") == [
            (november(1), ago(days=1)),
            (november(2), ago(days=2)),
            *[(november(4), ago(days=1))] * 2,
            (november(5), ago(days=0)),
        ]
    assert unchanged_file in log_df.inputFiles()
    assert (
        Feeds(spark, settings.store_dir)
        .requests(settings.last(timedelta(days=2)))
        .count()
        == 3
    )


def test_overlapping_backfills_do_not_create_duplicates(
    spark, data_dir, settings, caplog
):
    price = {
        "service_type": "SEARCH",
        "credit_per_req": 0.5,
        "effective_from": november(3),
    }
    events = [event(datetime(2025, 11, day)) for day in (1, 2, 3, 3, 4)]
    write_feeds(data_dir, raw_events=events, pricing=[price, price])
    rollups.nightly_priced_rollup(spark, data_dir, settings, november(1))
    for start_day, end_day in ((2, 3), (3, 4)):
        rollups.backfill_priced_rollup(
            spark, data_dir, settings, november(start_day), november(end_day)
        )
    rollup_df = Store.of(spark, settings).table(rollups.PRICED_DAILY).read()
    assert collect_sorted_rows(rollup_df, "metric_date", "total_estimated_credits") == [
        (november(1), None),
        (november(2), 0.001),
        (november(3), 1.0),
        (november(4), 0.5),
    ]
    assert "2 search prices are in force on 2025-11-03" in caplog.text


def test_retention_purge_uses_calendar_years_and_recovers_from_crash(
    spark, data_dir, settings
):
    days = [date(2023, 11, 4), date(2023, 11, 5), date(2024, 11, 5), date(2030, 1, 1)]
    write_feeds(data_dir, rollup_archive=build_archive_rows(*days))

    def purge_and_get_retained_dates(retention_years):
        retained_df = rollups.rollup_retention_purge(
            spark, data_dir, settings, retention_years
        )
        return [day for (day,) in collect_sorted_rows(retained_df, "metric_date")]

    assert purge_and_get_retained_dates(2) == days[1:]
    with stop_before_changing(rollups.USER_DAILY), pytest.raises(SimulatedCrash):
        purge_and_get_retained_dates(1)
    assert purge_and_get_retained_dates(2) == days[1:]
    assert purge_and_get_retained_dates(1) == days[2:]
    assert purge_and_get_retained_dates(5) == days[2:]


def test_default_price_merge_is_idempotent(spark, data_dir, settings):
    lowercase_price = {"service_type": "search", "effective_from": date(2024, 1, 1)}
    write_feeds(data_dir, pricing=[lowercase_price, lowercase_price])
    for _ in range(2):
        prices_df = configuration.pricing_default_merge(spark, data_dir, settings)
    rates = collect_sorted_rows(prices_df, "service_type", "credit_per_req")
    assert rates == [("SEARCH", 0.001), ("search", None), ("search", None)]


def apply_edits_sequentially(targets: list[dict], edits: list[dict]) -> list[dict]:
    deduplicated_edits = {edit["edit_id"]: edit for edit in edits}.values()
    for edit in sorted(
        deduplicated_edits, key=lambda edit: (edit["edited_at"], edit["edit_id"])
    ):
        merge_key = {name: edit[name] for name in ("service_name", "sla_metric")}
        matched = [row for row in targets if merge_key.items() <= row.items()]
        unmatched = [row for row in targets if row not in matched]
        if edit["edit_kind"] == "DELETE":
            targets = unmatched
        elif edit["edit_kind"] == "SET":
            updates = {name: edit[name] for name in ("threshold_value", "severity")}
            upsert_rows = matched or [merge_key | {"created_at": edit["edited_at"]}]
            targets = unmatched + [
                row | updates | {"updated_at": edit["edited_at"]} for row in upsert_rows
            ]
    return targets


def test_out_of_order_sla_edits_match_sequential_result(spark, data_dir, settings):
    feeds = generate_edge_case_feeds(seed=2)
    edits = random.Random(1).sample(feeds["sla_edits"], len(feeds["sla_edits"]))
    write_feeds(data_dir, slas=feeds["slas"])
    for batch in (edits[:30], edits[30:], []):
        append_feed_file(data_dir, "sla_edits", batch)
        merged_df = configuration.sla_edits_merge(spark, data_dir, settings)
    expected = apply_edits_sequentially(feeds["slas"], edits)
    assert collect_sorted_rows(merged_df) == sort_rows(
        tuple(map(row.get, merged_df.columns)) for row in expected
    )


def test_sla_merge_uses_default_targets_when_feed_is_missing(spark, data_dir, settings):
    edit = {"edit_id": 1, "edited_at": ago(days=1), "edit_kind": "DELETE"}
    target = {"service_name": "product_search", "sla_metric": "error_rate_pct"}
    append_feed_file(data_dir, "sla_edits", [edit | target])
    assert configuration.sla_edits_merge(spark, data_dir, settings).count() == 5


def test_sla_update_is_logged_as_delete_and_insert(spark, data_dir):
    original_df = Feeds(spark, data_dir).read("slas")
    changes_df = diff_slas(original_df, original_df.replace(1500.0, 1200.0))
    assert collect_sorted_rows(changes_df, "action", "new_threshold") == [
        ("DELETE", 1500),
        ("INSERT", 1200),
    ]
    assert diff_slas(create_feed_df(spark, "slas", []), original_df).count() == 6


def test_failed_strict_ingest_leaves_request_table_unchanged(spark, data_dir, settings):
    write_feeds(data_dir, raw_events=[event(latency="12ms"), event(ago(days=8))])
    for _ in range(2):
        ingest.ingest_request_log(spark, data_dir, settings)
    with pytest.raises(Exception, match="malformed response_time_ms"):
        ingest.ingest_request_log(spark, data_dir, settings, strict=True)
    stored_df = Store.of(spark, settings).table(ingest.RECENT_REQUESTS).read()
    assert collect_sorted_rows(stored_df, "response_time_ms") == [(-1,)]


def test_keeps_one_executive_report_per_report_date(spark, data_dir, settings):
    write_feeds(data_dir, raw_events=[event()])
    for as_of in (ago(weeks=1), ago(hours=1), ago(hours=0)):
        publishing.executive_report(spark, data_dir, replace(settings, as_of=as_of))
    reports_df = Store.of(spark, settings).table(publishing.EXECUTIVE_REPORTS).read()
    totals = collect_sorted_rows(reports_df, "report_date", "total_requests")
    assert totals == [(date(2025, 10, 29), 0), (november(5), 1)]
