"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from searchlens import cli
from searchlens.catalog import ALL_ENTRY_POINTS
from tests.building import AS_OF, ago, event, write_feeds
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, data_dir, monkeypatch):
    write_feeds(data_dir, raw_events=[event(), event(ago(days=3), query="blue hat")])
    monkeypatch.setattr(cli, "build_session", lambda master, config: spark)
    return lambda *args: cli.main(
        [*args, "--data", data_dir, "--as-of", AS_OF.isoformat()]
    )


def test_list_describes_all_entry_points(capsys):
    assert cli.main(["list"]) == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {entry[0] for entry in entries if len(entry) == 2} == set(ALL_ENTRY_POINTS)


def test_run_writes_report_with_given_settings(spark, run, tmp_path):
    output = str(tmp_path / "out")
    assert run("run", "daily_volume", "--lookback-days", "1", "--output", output) == 0
    assert collect_sorted_rows(spark.read.parquet(output)) == [(date(2025, 11, 5), 1)]


def test_sql_can_query_reports_and_stored_tables(run, settings, capsys):
    store_args = ("--store", settings.store_dir)
    assert run("run", "nightly_priced_rollup", "--day", "2025-11-02", *store_args) == 0
    capsys.readouterr()
    statement = """SELECT concat_ws('/', metric_date, requests)
        FROM stored_priced_daily_metrics JOIN daily_volume ON metric_date = day_bucket"""
    assert run("sql", statement, *store_args) == 0
    assert "2025-11-02/1" in capsys.readouterr().out


def test_role_option_masks_query_text(run, capsys):
    assert run("run", "top_queries", "--role", "sales") == 0
    stdout = capsys.readouterr().out
    assert "***MASKED***" in stdout and "red shoes" not in stdout


@pytest.mark.parametrize(
    ("args", "complaint"),
    [
        (("alert_sweep",), "needs --store"),
        (("daily_volume", "--years", "1"), "does not take --years"),
        (("alert_sweep", "--store", "unused", "--follow", "5"), "only streams"),
    ],
)
def test_invalid_options_are_rejected(run, capsys, args, complaint):
    with pytest.raises(SystemExit):
        run("run", *args)
    assert complaint in capsys.readouterr().err
