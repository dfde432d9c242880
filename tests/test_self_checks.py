"""Tests for validation suite counts and run history. The malformed input is synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from searchlens.jobs import self_checks
from searchlens.jobs.self_checks import (
    STANDARD_PROBES,
    Check,
    Probe,
    validation_suite_run,
)
from searchlens.operators.requests import parse_requests
from searchlens.sources.tables import Store
from tests.building import ABSENT, AS_OF, append_feed_file, ago, event, write_feeds
from tests.comparing import collect_as_map, collect_single_row, collect_sorted_rows
from tests.stopping import SimulatedCrash, stop_before_changing


@pytest.fixture
def healthy(data_dir):
    return write_feeds(data_dir, raw_events=[event()], slas=[{}], pricing=[{}])


def test_checks_report_expected_counts_for_edge_cases(spark, data_dir, settings):
    events = [event(), event(), event(ago(days=7), service=None, latency=None)]
    events += [
        event(latency=ABSENT),
        event() | {"attributes_json": '{"ai.obs.object.name":"s"'},
    ]
    events += [
        event(name="RERANK"),
        event(ago(days=30)),
        event(ago(days=93)),
        event(ago(days=-7)),
    ]
    write_feeds(
        data_dir,
        raw_events=events,
        slas=[{"severity": severity} for severity in ("info", "Info", "Info", None)],
        rollup_archive=[{"metric_date": date(2023, 11, day)} for day in (4, 5)],
    )
    outcomes_df = validation_suite_run(spark, data_dir, settings)
    assert collect_sorted_rows(outcomes_df, "test_name", "observed", "passed") == [
        ("counts_reconcile", 0, True),
        ("events_flowing", 6, True),
        ("key_fields_present", 3, True),
        ("prices_defined", 0, False),
        ("requests_present", 5, True),
        ("retention_kept", 1, False),
        ("severities_valid", 2, False),
        ("slas_defined", 4, True),
        ("trend_has_weeks", 3, True),
    ]
    run = collect_single_row(
        Store.of(spark, settings).table(self_checks.CHECK_RUNS).read()
    )
    assert (run["total_tests"], run["failed_tests"], run["pass_rate_pct"]) == (
        9,
        3,
        66.7,
    )
    run_statuses = set(
        collect_sorted_rows(outcomes_df, "overall_status", "suite_run_id")
    )
    assert run_statuses == {("HAS_FAILURES", run["suite_run_id"])}


def test_reconciliation_fails_when_parser_drops_a_request(
    spark, healthy, settings, monkeypatch
):
    def parse_and_drop_nulls(events, log_format, fields):
        return parse_requests(events, log_format, fields).dropna(
            subset=list(fields[:1])
        )

    append_feed_file(healthy, "raw_events", [event(service=None)])
    monkeypatch.setattr("searchlens.sources.feeds.parse_requests", parse_and_drop_nulls)
    failed_df = validation_suite_run(spark, healthy, settings).where("NOT passed")
    assert collect_sorted_rows(failed_df, "test_name", "observed") == [
        ("counts_reconcile", 1)
    ]


def test_exception_in_one_check_does_not_fail_others(spark, healthy, settings):
    failing_probe = Probe(
        "OWN", lambda feeds: feeds.read("slas").select("nope"), (Check("own", "Ours"),)
    )
    outcomes_df = validation_suite_run(
        spark, healthy, settings, (failing_probe, *STANDARD_PROBES)
    )
    assert collect_sorted_rows(
        outcomes_df.where("NOT passed"), "test_name", "observed"
    ) == [("own", None)]

    results_df = Store.of(spark, settings).table(self_checks.CHECK_RESULTS).read()
    assert len(collect_as_map(results_df, "test_run_id", "passed")) == 10
    assert set(collect_sorted_rows(results_df, "executed_at", "executed_by")) == {
        (AS_OF, settings.run_by)
    }
    assert "nope" in collect_as_map(results_df, "test_name", "error_message")["own"]


def test_interrupted_run_remains_in_run_history(spark, healthy, settings):
    with stop_before_changing(self_checks.CHECK_RESULTS), pytest.raises(SimulatedCrash):
        validation_suite_run(spark, healthy, settings)
    validation_suite_run(spark, healthy, settings)
    runs_df = Store.of(spark, settings).table(self_checks.CHECK_RUNS).read()
    assert collect_sorted_rows(runs_df, "overall_status", "total_tests") == [
        ("ALL_PASSED", 9),
        ("RUNNING", None),
    ]


def test_run_summary_is_recomputed_when_new_results_arrive(spark, data_dir, settings):
    for passed in (True, None):
        result = {"test_suite_run_id": "run", "passed": passed, "executed_at": AS_OF}
        append_feed_file(data_dir, "check_results", [result])
        runs_df = self_checks.check_run_summary(spark, data_dir, settings)
    assert collect_sorted_rows(runs_df) == [
        ("run", AS_OF, AS_OF, 2, 1, 1, 50, "HAS_FAILURES")
    ]
