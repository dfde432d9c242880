"""Role-based access to reports, and temporary view registration for SQL users."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable
from dataclasses import replace
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from searchlens.operators import privacy
from searchlens.plans import (
    alert_replays,
    baselines,
    behavior,
    costs,
    errors,
    health,
    latency,
    slas,
    traffic,
)
from searchlens.plans import privacy as privacy_reports
from searchlens.session import map_concurrently, summarize_error
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.batch_tables import BatchTable
from searchlens.sources.tables import Store
from searchlens.streaming.folding import MERGED_TABLES

log = logging.getLogger(__name__)

EntryPoint = Callable[..., DataFrame]


def collect_entry_points(*modules: ModuleType) -> dict[str, EntryPoint]:
    """Return the functions that the modules export in ``__all__``, keyed by name."""
    return {
        name: getattr(module, name) for module in modules for name in module.__all__
    }


REPORTS = collect_entry_points(
    latency,
    traffic,
    errors,
    behavior,
    costs,
    slas,
    baselines,
    privacy_reports,
    health,
    alert_replays,
)

# Maps each tenant-isolated report to the column that identifies the tenant.
TENANT_COLUMNS = {
    "tenant_metrics": "tenant_identifier",
    "cost_by_user": "role_name",
    "chargeback_by_role": "role_name",
    "cost_showback": "team_identifier",
}
# These reports expose text that request masking does not cover.
ADMIN_ONLY_REPORTS = ("access_audit", "redact_text_all_classes")
# This report must scan the unmasked text, but never includes it in its output.
_UNMASKED_INPUT_REPORTS = ("pii_audit",)


def build_report_for_role(
    role: str,
    name: str,
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build a report with query text masking and tenant filtering applied for a role.

    Masking is applied before aggregation, so the grouping cannot leak masked text.
    """
    audience = privacy.resolve_audience(
        role, settings.admin_roles, settings.readonly_roles
    )
    if audience == privacy.ADMIN:
        return REPORTS[name](spark, data_dir, settings)
    if name in ADMIN_ONLY_REPORTS:
        raise PermissionError(f"{name} is for admin roles only")
    if name not in _UNMASKED_INPUT_REPORTS:
        settings = replace(settings, masked_for=audience)
    report_df = REPORTS[name](spark, data_dir, settings)
    if name in TENANT_COLUMNS:
        return privacy.filter_by_tenant(
            report_df, TENANT_COLUMNS[name], role, settings.admin_roles
        )
    return report_df


def register_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    role: str | None = None,
    names: Iterable[str] | None = None,
) -> list[str]:
    """Register reports as temporary views for ``spark.sql`` and return the view names.

    ``role`` defaults to an admin role, and ``names`` to every report the role can access.
    Reports whose feed does not exist are logged and skipped.
    """
    role = role or settings.admin_roles[0]
    if names is None:
        names = (
            name
            for name in REPORTS
            if role in settings.admin_roles or name not in ADMIN_ONLY_REPORTS
        )

    def register_view(name: str) -> str | None:
        try:
            build_report_for_role(
                role, name, spark, data_dir, settings
            ).createOrReplaceTempView(name)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            log.warning("no view %s: %s", name, summarize_error(exc))
            return None
        return name

    return [name for name in map_concurrently(spark, register_view, names) if name]


def register_tables(store: Store) -> list[str]:
    """Register each table in the store as an unmasked temporary view named ``stored_<name>``."""
    views = {"stored_" + re.sub(r"\W", "_", name): name for name in store.names()}
    for view, name in views.items():
        spec = MERGED_TABLES.get(name)
        (
            BatchTable(store, spec).read() if spec else store.read(name)
        ).createOrReplaceTempView(view)
    return list(views)
