"""Registry of reports, batch jobs and streaming jobs, with their reference SQL."""

from __future__ import annotations

import re
from importlib.resources import files
from importlib.resources.abc import Traversable

from searchlens.jobs import (
    alerts,
    configuration,
    dashboard,
    event_log,
    ingest,
    monitoring_run,
    notifications,
    publishing,
    rollups,
    self_checks,
    volume_model,
)
from searchlens.streaming import alerts as stream_alerts
from searchlens.streaming import ingest as stream_ingest
from searchlens.streaming import live, metrics, sla_audit, totals
from searchlens.views import REPORTS, collect_entry_points

BATCH_JOBS = collect_entry_points(
    event_log,
    ingest,
    rollups,
    configuration,
    publishing,
    self_checks,
    alerts,
    notifications,
    volume_model,
    dashboard,
    monitoring_run,
)
STREAMING_JOBS = collect_entry_points(
    stream_ingest, totals, metrics, stream_alerts, sla_audit, live
)
ALL_ENTRY_POINTS = {**REPORTS, **BATCH_JOBS, **STREAMING_JOBS}


def get_reference_sql(name: str) -> str | None:
    """Return an entry point's DuckDB reference query for the default settings, if it has one.

    The query reads each feed as a table of the same name. It shares no code with the Spark
    implementation, so the two can be checked against each other. Queries build on the relations in
    ``shared.sql`` and can include another query with ``{{name}}``.
    """
    if not _get_sql_file(name).is_file():
        return None
    shared_sql = (files("searchlens.plans") / "sql" / "shared.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_sql}SELECT * FROM (\n{_render_sql(name)})"


def _render_sql(name: str) -> str:
    template = _get_sql_file(name).read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _render_sql(match[1]), template)


def _get_sql_file(name: str) -> Traversable:
    package = ALL_ENTRY_POINTS[name].__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{name}.sql"
