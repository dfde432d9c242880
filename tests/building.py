"""Test data builders for small feeds and request tables."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from searchlens.sources.schemas import FEED_SCHEMAS, REQUEST_SCHEMA

AS_OF = datetime(2025, 11, 5, 15)
START_TIME = datetime(2025, 9, 24)

# Sentinel for an omitted key, since None represents JSON null.
ABSENT = object()


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


def event(
    at: datetime = ago(minutes=10),
    *,
    name: object = "SEARCH_REQUEST",
    service: object = "shop",
    database: object = "retail",
    user: object = "ann",
    role: object = "sales",
    query: object = "red shoes",
    latency: object = 100,
    status: object = 200,
    limit: object = 10,
    request_id: object = ABSENT,
    session: object = ABSENT,
    delay: timedelta = timedelta(minutes=1),
    extra: Mapping[str, object] | None = None,
    prefix: str = "ai.obs.",
) -> dict:
    """Build one row of the raw event log."""

    def build_payload(fields: Mapping[str, object], key_prefix: str = prefix) -> dict:
        return {
            key_prefix + key: value
            for key, value in fields.items()
            if value is not ABSENT
        }

    body = {
        "query": query,
        "limit": limit,
        "request_id": request_id,
        "session_id": session,
    }
    attributes = {
        "object.name": service,
        "database.name": database,
        "schema.name": "search",
        "user.name": user,
        "role.name": role,
        **(extra or {}),
    }
    value = {
        "request_body": build_payload(body, ""),
        "response_time_ms": latency,
        "response_status_code": status,
        "operation_type": "QUERY",
    }
    return {
        "event_timestamp": at,
        "record_json": json.dumps({"name": name}),
        "attributes_json": json.dumps(build_payload(attributes)),
        "value_json": json.dumps(build_payload(value)),
        "arrived_at": at + delay,
    }


def create_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a DataFrame from dicts. Missing columns are null and timestamps are UTC."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def create_feed_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return create_df(spark, rows, FEED_SCHEMAS[name])


def request(at: datetime = ago(minutes=10), **fields: object) -> dict:
    """Build one row of the typed request table."""
    defaults = {
        "service_name": "shop",
        "user_name": "ann",
        "role_name": "sales",
        "query_text": "red shoes",
        "response_time_ms": 100,
        "status_code": 200,
    }
    return {"event_timestamp": at, **defaults, **fields}


def requests(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return create_df(spark, rows, REQUEST_SCHEMA)


def append_feed_file(data_dir: str, name: str, rows: Iterable[Mapping]) -> Path:
    """Append rows to a feed as a new Parquet file with timezone-naive timestamps."""
    schema = to_arrow_schema(
        StructType.fromDDL(FEED_SCHEMAS[name]), timestamp_utc=False
    )
    feed_dir = Path(data_dir) / f"{name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = feed_dir / f".{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    return temp_path.rename(feed_dir / f"{temp_path.name[1:]}.parquet")


def write_feeds(data_dir: str, **feeds: Iterable[Mapping]) -> str:
    """Write the given feeds, plus an empty Parquet file for every other feed."""
    for name in FEED_SCHEMAS:
        append_feed_file(data_dir, name, feeds.get(name, []))
    return data_dir
