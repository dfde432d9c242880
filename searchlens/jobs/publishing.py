"""Publish masked requests, tenant metrics and the executive report for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from searchlens.functions.times import EVENT_TIME
from searchlens.operators import executive, privacy
from searchlens.operators.merges import union_all
from searchlens.operators.requests import CALLER, OUTCOME, SERVICE, USER
from searchlens.periods import Period
from searchlens.plans.traffic import tenant_metrics
from searchlens.session import map_concurrently
from searchlens.settings import DEFAULTS, Settings
from searchlens.sources.feeds import Feeds
from searchlens.sources.schemas import REQUEST_SCHEMA
from searchlens.sources.tables import Store, TableSpec

__all__ = ["publish_masked_requests", "publish_tenant_metrics", "executive_report"]

TENANT = "tenant_identifier"

AUDIENCE_REQUESTS = {
    audience: TableSpec(f"requests_for_{audience}", REQUEST_SCHEMA, EVENT_TIME)
    for audience in privacy.AUDIENCES
}
TENANT_METRICS = TableSpec(
    "tenant_metrics",
    """tenant_identifier string, service_name string, usage_date date, daily_requests bigint,
    active_users bigint, avg_latency_ms double, p95_latency_ms double, error_count bigint,
    error_rate_pct double""",
    time_column="usage_date",
    unit="month",
    order=(TENANT, "service_name"),
)
EXECUTIVE_REPORTS = TableSpec(
    "executive_reports",
    """report_date date, total_requests bigint, distinct_services bigint, distinct_users bigint,
    avg_latency_ms double, error_rate_pct double, p95_status string, p99_status string,
    error_status string, error_highlight boolean, total_tests bigint, passed_tests bigint,
    failed_tests bigint, pass_rate_pct double""",
    time_column="report_date",
)


def publish_masked_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the last week's requests for each audience, masking query text by access level.

    Each audience has its own table, so that access can be granted per directory. Returns the union
    of all three tables.
    """
    store = Store.of(spark, settings)
    tables = {
        audience: store.table(spec) for audience, spec in AUDIENCE_REQUESTS.items()
    }
    tables[privacy.ADMIN].overwrite(Feeds(spark, data_dir, settings).recent_requests())
    unmasked = tables[privacy.ADMIN].read()
    map_concurrently(
        spark,
        lambda audience: tables[audience].overwrite(
            privacy.mask_text(unmasked, audience)
        ),
        (privacy.READONLY, privacy.OTHER),
    )
    audience_dfs = (
        table.read().select(
            lit(audience).alias("audience"), EVENT_TIME, *CALLER, "query_text"
        )
        for audience, table in tables.items()
    )
    return union_all(audience_dfs)


def read_requests_as(
    spark: SparkSession, settings: Settings, role: str | None
) -> DataFrame:
    """Return the published requests visible to ``role``, fully masked if the role is unknown."""
    audience = privacy.resolve_audience(
        role, settings.admin_roles, settings.readonly_roles
    )
    return Store.of(spark, settings).table(AUDIENCE_REQUESTS[audience]).read()


def publish_tenant_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the last month's tenant metrics and return each row once per role that can view it."""
    table = Store.of(spark, settings).table(TENANT_METRICS)
    table.overwrite(tenant_metrics(spark, data_dir, settings))
    return privacy.explode_viewer_roles(table.read(), TENANT, settings.admin_roles)


def read_tenant_metrics_as(
    spark: SparkSession, settings: Settings, role: str
) -> DataFrame:
    """Return the published metrics for the role's own tenant. Admin roles see all tenants."""
    metrics = Store.of(spark, settings).table(TENANT_METRICS).read()
    return privacy.filter_by_tenant(metrics, TENANT, role, settings.admin_roles)


def executive_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Store and return the weekly metrics for the report date. Delivery is handled downstream."""
    feeds = Feeds(spark, data_dir, settings)
    requests = feeds.recent_requests(SERVICE, USER, *OUTCOME)
    metrics = executive.executive_report(requests, feeds.read("check_results"))
    report_date = settings.as_of.date()
    report_period = Period.of_days(report_date, report_date)
    table = Store.of(spark, settings).table(EXECUTIVE_REPORTS)
    table.replace(metrics.withColumn("report_date", lit(report_date)), [report_period])
    return table.read(report_period).drop("report_date")
