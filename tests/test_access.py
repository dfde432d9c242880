"""Tests for role-based masking and row filtering. All PII here is synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from searchlens.jobs import publishing
from searchlens.views import register_views, build_report_for_role
from tests.building import append_feed_file, event, write_feeds
from tests.comparing import collect_sorted_rows

SENSITIVE_QUERY = "kim@mail.test wants a refund"


@pytest.fixture
def tenants(data_dir):
    roles = ("sales", "Sales", "obs_admin", None)
    return write_feeds(
        data_dir, raw_events=[event(role=role, query=SENSITIVE_QUERY) for role in roles]
    )


def test_only_admin_table_contains_unmasked_query_text(spark, tenants, settings):
    publishing.publish_masked_requests(spark, tenants, settings)
    expected_by_role = {
        "obs_admin": SENSITIVE_QUERY,
        "obs_readonly": "***EMAIL*****REDACTED***",
        "OBS_ADMIN": "***MASKED***",
        None: "***MASKED***",
    }
    for role, text in expected_by_role.items():
        requests = publishing.read_requests_as(spark, settings, role)
        assert collect_sorted_rows(requests, "query_text") == [(text,)] * 4

    files = Path(settings.store_dir).rglob("*.parquet")
    files_with_pii = (
        file for file in files if "kim@" in str(pq.ParquetFile(file).read().to_pylist())
    )
    tables = {file.relative_to(settings.store_dir).parts[0] for file in files_with_pii}
    assert tables == {"requests_for_admin"}


def test_tenant_reads_only_its_own_metrics(spark, tenants, settings):
    publishing.publish_tenant_metrics(spark, tenants, settings)

    def get_visible_tenants(role):
        metrics_df = publishing.read_tenant_metrics_as(spark, settings, role)
        return [
            tenant for (tenant,) in collect_sorted_rows(metrics_df, "tenant_identifier")
        ]

    assert get_visible_tenants("sales") == ["sales"]
    assert get_visible_tenants("stranger") == get_visible_tenants(None) == []
    assert get_visible_tenants("obs_admin") == ["Sales", "obs_admin", "sales", None]


def test_reports_are_masked_and_filtered_by_role(spark, tenants):
    def collect_report(name, column):
        return collect_sorted_rows(
            build_report_for_role("sales", name, spark, tenants), column
        )

    assert collect_report("top_queries", "query_text") == [("***MASKED***",)]
    assert collect_report("cost_by_user", "role_name") == [("sales",)]
    assert collect_report("pii_audit", "detected_pii_type") == [("EMAIL",)] * 4
    with pytest.raises(PermissionError):
        collect_report("access_audit", "query_text")


def test_views_apply_role_masking_and_skip_reports_with_missing_feeds(spark, data_dir):
    append_feed_file(data_dir, "raw_events", [event(query=SENSITIVE_QUERY)])
    names = register_views(
        spark, data_dir, role="sales", names=["top_queries", "budget_burn"]
    )
    assert names == ["top_queries"]
    assert collect_sorted_rows(spark.sql("SELECT query_text FROM top_queries")) == [
        ("***MASKED***",)
    ]
