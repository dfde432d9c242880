"""Command-line interface for ``python -m searchlens``."""

from __future__ import annotations

import argparse
import inspect
import logging
import re
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from searchlens.catalog import ALL_ENTRY_POINTS, BATCH_JOBS, STREAMING_JOBS
from searchlens.session import build_session
from searchlens.settings import DEFAULTS, LogFormat, Settings
from searchlens.sources.tables import Store
from searchlens.streaming.ingest import with_request_table
from searchlens.views import (
    REPORTS,
    register_tables,
    register_views,
    build_report_for_role,
)

# Job-specific options, named after the job parameters they map to.
_JOB_OPTIONS = ("day", "first_day", "last_day", "days", "years", "strict", "role")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if any task or panel failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_entry_points()
        return 0

    logging.basicConfig(level=logging.WARNING)
    spark = build_session(args.master, dict(args.conf))
    settings = _build_settings(args)
    if args.store and (args.command == "sql" or args.name in REPORTS):
        settings = with_request_table(
            spark, args.data, replace(settings, stream_interval=None)
        )
    if args.command == "sql":
        referenced_reports = set(re.findall(r"\w+", args.statement)) & set(REPORTS)
        register_views(spark, args.data, settings, args.role, referenced_reports)
        if args.store and args.role in (None, *settings.admin_roles):
            register_tables(Store(spark, args.store))
        return _output_results(spark.sql(args.statement), args)

    entry_point = ALL_ENTRY_POINTS[args.name]
    job_args = {name: getattr(args, name) for name in _JOB_OPTIONS}
    options = {name: value for name, value in job_args.items() if value is not None}
    if args.name in REPORTS:
        role = options.pop("role", settings.admin_roles[0])
    elif not args.store:
        parser.error(f"{args.name} keeps tables and needs --store")
    if args.follow and args.name not in STREAMING_JOBS:
        parser.error("only streams take --follow")
    parameters = inspect.signature(entry_point).parameters
    if "views" in parameters:
        # Skip view registration, since the session ends before the views could be queried.
        options["views"] = False
    if unsupported := options.keys() - parameters.keys():
        parser.error(
            f"{args.name} does not take --{min(unsupported).replace('_', '-')}"
        )
    if args.name in REPORTS:
        return _output_results(
            build_report_for_role(role, args.name, spark, args.data, settings), args
        )
    return _output_results(entry_point(spark, args.data, settings, **options), args)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    add = common.add_argument
    add("--data", required=True, help="folder that holds the feeds")
    add(
        "--as-of",
        required=True,
        type=datetime.fromisoformat,
        help="instant to report on, in UTC",
    )
    add(
        "--monitoring-start",
        type=datetime.fromisoformat,
        default=DEFAULTS.monitoring_start,
    )
    add("--lookback-days", type=float, default=DEFAULTS.lookback.days)
    add("--key-prefix", default=DEFAULTS.log_format.key_prefix)
    add("--request-event", default=DEFAULTS.log_format.request_event)
    add(
        "--warehouse",
        default=DEFAULTS.warehouse,
        help="warehouse that runs the monitoring",
    )
    add(
        "--database",
        default=DEFAULTS.database,
        help="database that holds the monitoring data",
    )
    add("--format", default=DEFAULTS.feed_format, help="file format of the feeds")
    add(
        "--store",
        help="folder for tables and checkpoints; reports then parse only new events",
    )
    add("--role", help="mask query texts and filter tenants for this role")
    add(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    add("--rows", type=int, default=20, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="searchlens", description="Search telemetry on Spark."
    )
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe every report, job and stream")

    run_parser = subparsers.add_parser(
        "run", parents=[common], help="run a report, job or stream"
    )
    run_parser.add_argument("name", choices=ALL_ENTRY_POINTS, metavar="name")
    for option in ("--day", "--first-day", "--last-day"):
        run_parser.add_argument(
            option, type=date.fromisoformat, help="for the rollup jobs"
        )
    run_parser.add_argument("--days", type=int, help="days that the event log keeps")
    run_parser.add_argument(
        "--years", type=int, help="years that the retention job keeps"
    )
    run_parser.add_argument(
        "--strict", action="store_true", default=None, help="fail on a bad number"
    )
    run_parser.add_argument(
        "--follow", type=float, metavar="SECONDS", help="keep a stream running"
    )
    run_parser.add_argument(
        "--max-files", type=int, help="most files in one batch of a stream"
    )

    sql_parser = subparsers.add_parser(
        "sql", parents=[common], help="query the reports and stored tables"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(follow=None, max_files=None)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        as_of=args.as_of,
        monitoring_start=args.monitoring_start,
        lookback=timedelta(days=args.lookback_days),
        log_format=LogFormat(args.key_prefix, args.request_event),
        warehouse=args.warehouse,
        database=args.database,
        store_dir=args.store,
        feed_format=args.format,
        max_files_per_batch=args.max_files or DEFAULTS.max_files_per_batch,
        stream_interval=timedelta(seconds=args.follow) if args.follow else None,
    )


def _print_entry_points() -> None:
    for title, entry_points in (
        ("Reports", REPORTS),
        ("Jobs", BATCH_JOBS),
        ("Streams", STREAMING_JOBS),
    ):
        print(f"{title}:")
        for name, entry_point in entry_points.items():
            print(f"  {name:30}{inspect.getdoc(entry_point).splitlines()[0]}")


def _output_results(rows: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(args.rows, truncate=60)
    is_status_report = args.command == "run" and {"status", "error"} <= set(
        rows.columns
    )
    return int(is_status_report and not rows.where("error IS NOT NULL").isEmpty())
