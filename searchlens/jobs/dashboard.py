"""Materialize the dashboard tables as of a single timestamp."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from searchlens.operators.ranking import get_top_n
from searchlens.operators.requests import CALLER
from searchlens.session import map_concurrently, summarize_error
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.literals import create_literal_df
from searchlens.sources.tables import Store, with_shared_store
from searchlens.streaming.ingest import with_request_table
from searchlens.views import build_report_for_role

__all__ = ["dashboard_refresh"]

log = logging.getLogger(__name__)

_STATUS_SCHEMA = """tab string, panel string, status string, row_count bigint, error string,
    refreshed_as_of timestamp"""


@dataclass(frozen=True)
class Panel:
    """A report on a dashboard tab, with an optional row limit and sort order for ``get_top_n``."""

    tab: str
    report: str
    rows: int | None = None
    order: tuple[str, ...] = ()


PANELS = (
    Panel("overview", "kpi_summary"),
    Panel("overview", "service_registry"),
    Panel("overview", "volume_anomalies"),
    Panel("latency", "latency_pivot"),
    Panel("latency", "latency_analysis", 24, ("-hour_bucket", "service_name")),
    Panel(
        "latency",
        "sla_compliance",
        50,
        ("sla_status", "service_name", "sla_metric", "threshold_value", "severity"),
    ),
    Panel("abuse", "abuse_detection", 20, ("-peak_rpm", "-total_requests_1h", *CALLER)),
    Panel(
        "abuse", "frustration_signals", 20, ("-repeat_count", "user_name", "query_text")
    ),
    Panel("abuse", "query_quality", 30, ("-zero_result_count", "query_text")),
    Panel("cost", "top_spenders"),
    Panel("cost", "spend_by_role"),
    Panel("cost", "daily_compute_costs", 30, ("-usage_date",)),
    Panel("trends", "adoption_trend"),
    Panel("trends", "volume_forecast"),
    Panel(
        "trends",
        "tenant_metrics",
        50,
        ("-usage_date", "-daily_requests", "tenant_identifier", "service_name"),
    ),
    Panel(
        "governance",
        "pii_audit",
        20,
        ("-event_timestamp", "user_name", "service_name", "detected_pii_type"),
    ),
    Panel("governance", "schema_drift"),
    Panel("governance", "event_data_quality", 24, ("-hour_bucket",)),
    Panel("governance", "freshness_status"),
)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    role: str | None = None,
) -> DataFrame:
    """Write each panel to the table ``dashboard/<role>/<tab>/<report>`` and return the statuses.

    Panels share the stored request table, so a refresh parses only new events. A failed panel is
    marked FAILED and keeps its previous table without blocking the others. The role (admin by
    default) controls query text masking and tenant filtering.
    """
    settings = with_shared_store(spark, settings)
    store, role = Store.of(spark, settings), role or settings.admin_roles[0]
    if not re.fullmatch(r"\w[\w.-]*", role):
        raise ValueError(f"the role {role!r} cannot be the name of a folder")
    try:
        settings = with_request_table(spark, data_dir, settings)
    except Exception:
        log.exception(
            "the request table could not be brought up to date; reading the log instead"
        )

    def refresh_panel(panel: Panel) -> tuple:
        try:
            report_df = build_report_for_role(
                role, panel.report, spark, data_dir, settings
            )
            if panel.rows:
                report_df = get_top_n(report_df, panel.rows, *panel.order)
            saved_df = store.saved(
                f"dashboard/{role}/{panel.tab}/{panel.report}", report_df
            )
            result = ("OK", saved_df.count(), None)
        except Exception as exc:
            log.exception("panel %s could not be refreshed", panel.report)
            result = ("FAILED", None, summarize_error(exc))
        return (panel.tab, panel.report, *result, settings.as_of)

    statuses = create_literal_df(
        spark, map_concurrently(spark, refresh_panel, PANELS), _STATUS_SCHEMA
    )
    return store.saved(f"dashboard/{role}/status", statuses)
