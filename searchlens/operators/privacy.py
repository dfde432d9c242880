"""Query text redaction, role-based masking, tenant filtering and access auditing.

This library cannot prevent direct file access. These operators produce tables that are safe to
share; the storage system must enforce access control on their directories.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    exists,
    explode,
    lit,
)

from searchlens.functions import text as patterns
from searchlens.functions.labels import null_as_false
from searchlens.functions.times import EVENT_TIME

ADMIN = "admin"
READONLY = "readonly"
OTHER = "other"
AUDIENCES = (ADMIN, READONLY, OTHER)

RULE_SETS = {
    "first_match": patterns.redact,
    "guarded": patterns.redact_guarded,
    "all": patterns.redact_all,
}


def redact(
    df: DataFrame, input_column: str, output_column: str, rule_set: str = "first_match"
) -> DataFrame:
    """Redact a text column using one of the ``RULE_SETS`` and rename it to ``output_column``."""
    redacted = df.withColumn(input_column, RULE_SETS[rule_set](col(input_column)))
    return redacted.withColumnRenamed(input_column, output_column)


def pii_audit(requests: DataFrame) -> DataFrame:
    """Report who sent each type of PII, omitting the query text. Requires unmasked requests."""
    pii_type = patterns.classify_sensitive_data(col("query_text"))
    return requests.select(
        EVENT_TIME,
        "user_name",
        "service_name",
        pii_type.alias("detected_pii_type"),
        lit(patterns.REDACTED).alias("redacted_query"),
    ).where(col("detected_pii_type").isNotNull())


def resolve_audience(
    role: str | None, admin_roles: Collection[str], readonly_roles: Collection[str]
) -> str:
    """Map a role to its audience. Unlisted roles get the least privileged audience."""
    if role in admin_roles:
        return ADMIN
    return READONLY if role in readonly_roles else OTHER


def mask_text(df: DataFrame, audience: str, column: str = "query_text") -> DataFrame:
    """For non-admin audiences, mask ``column`` and drop ``raw_event``, which also has the text."""
    if audience == ADMIN:
        return df
    masked_text = (
        patterns.preview(col(column)) if audience == READONLY else lit(patterns.MASKED)
    )
    return df.withColumn(column, masked_text).drop("raw_event")


def filter_by_tenant(
    df: DataFrame, tenant_column: str, role: str, admin_roles: Collection[str]
) -> DataFrame:
    """Return rows where ``tenant_column`` equals ``role``, or all rows for an admin role."""
    return df if role in admin_roles else df.where(col(tenant_column) == lit(role))


def explode_viewer_roles(
    df: DataFrame, tenant_column: str, admin_roles: Collection[str]
) -> DataFrame:
    """Emit each row once per ``viewer_role`` that can access it under ``filter_by_tenant``."""
    viewer_roles = array_distinct(
        array_compact(array(*map(lit, admin_roles), col(tenant_column)))
    )
    return df.select(explode(viewer_roles).alias("viewer_role"), "*")


def access_audit(
    access_history: DataFrame, query_history: DataFrame, database: str
) -> DataFrame:
    """Return access records for a database or its objects, with each query's role and text."""
    object_names = col("direct_objects_accessed.object_name")
    is_exact_match = null_as_false(array_contains(object_names, database))
    is_prefix_match = exists(object_names, lambda name: name.startswith(f"{database}."))
    return (
        access_history.where(is_exact_match | is_prefix_match)
        .join(query_history, "query_id")
        .select(
            "query_id",
            "query_start_time",
            "user_name",
            "role_name",
            "query_text",
            object_names.alias("object_names"),
            is_exact_match.alias("exact_match"),
        )
    )
