"""Parse the raw JSON event log into typed search requests. Supports batch and streaming input."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    nvl,
    raise_error,
    sha2,
    trim,
    unix_seconds,
    when,
)

from searchlens.functions.documents import (
    extract_raw_field,
    with_pushdown_barrier,
    get_document_fields,
    has_string_field,
    parse_document,
    build_string_schema,
    parse_rounded_long,
)
from searchlens.functions.text import collapse_whitespace
from searchlens.functions.times import EVENT_TIME, to_local_time
from searchlens.settings import LogFormat

SERVICE = "service_name"
USER = "user_name"
ROLE = "role_name"
QUERY = "query_text"
LATENCY = "response_time_ms"
STATUS = "status_code"
LIMIT = "result_limit"

CALLER = (SERVICE, USER, ROLE)
OUTCOME = (LATENCY, STATUS)
NUMBER_FIELDS = (*OUTCOME, LIMIT)

# Source JSON key for each request field. All keys are prefixed except those in the request body.
ATTRIBUTE_KEYS = {
    SERVICE: "object.name",
    "database_name": "database.name",
    "schema_name": "schema.name",
    USER: "user.name",
    ROLE: "role.name",
}
VALUE_KEYS = {
    LATENCY: "response_time_ms",
    STATUS: "response_status_code",
    "operation_type": "operation_type",
}
BODY_KEY = "request_body"
BODY_KEYS = {
    QUERY: "query",
    LIMIT: "limit",
    "request_id": "request_id",
    "session_id": "session_id",
}

ALL_FIELDS = (
    *ATTRIBUTE_KEYS,
    QUERY,
    *NUMBER_FIELDS,
    "request_id",
    "session_id",
    "operation_type",
)

# Sentinel values that keep requests with missing fields visible in reports.
MISSING_QUERY = "NULL_QUERY"
MISSING_NUMBER = -1
FIELD_DEFAULTS = {QUERY: MISSING_QUERY, LATENCY: MISSING_NUMBER, STATUS: MISSING_NUMBER}

STATUS_OK = 200
US_ZONES = {"et": "America/New_York", "pt": "America/Los_Angeles"}

_DOCUMENT_COL = "parsed_document"


@cache
def is_request(log_format: LogFormat = LogFormat()) -> Column:
    """Return whether a raw event is a search request."""
    name = log_format.request_event
    # Fast path: most records contain only the name, and string comparison is cheaper than parsing.
    is_exact_match = col("record_json") == json.dumps(
        {"name": name}, separators=(",", ":")
    )
    return is_exact_match | has_string_field("record_json", "name", name)


def is_error() -> Column:
    """Return whether a request has a non-200 status, or null if the status is null."""
    return col(STATUS) != STATUS_OK


def parse_requests(
    events: DataFrame,
    log_format: LogFormat = LogFormat(),
    fields: Sequence[str] = ALL_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Parse search requests into rows of event time, ``fields``, ``raw_event`` and ``arrived_at``.

    Missing fields and fields of unparseable documents are null. Malformed numbers are also null,
    unless ``strict`` is set, in which case they fail the job that reads them. Spark cannot prune
    JSON keys automatically, so requesting only the required fields makes parsing cheaper.
    """
    parse_number = _parse_number_strict if strict else _parse_number_lenient
    numeric_cols = {
        name: parse_number(name) for name in fields if name in NUMBER_FIELDS
    }
    return _extract_raw_fields(events, log_format, tuple(fields)).withColumns(
        numeric_cols
    )


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill null queries, latencies and statuses with sentinels. A null status becomes an error."""
    columns = FIELD_DEFAULTS.keys() & requests.columns
    return requests.withColumns(
        {name: nvl(name, lit(FIELD_DEFAULTS[name])) for name in columns}
    )


def find_malformed_numbers(
    events: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Return one row for each value that would fail strict parsing."""
    raw_fields = _extract_raw_fields(events, log_format, (SERVICE, *NUMBER_FIELDS))
    unpivoted = raw_fields.unpivot(
        [EVENT_TIME, SERVICE], NUMBER_FIELDS, "field_name", "raw_text"
    )
    return unpivoted.where(_is_malformed(col("raw_text")))


def with_local_times(
    requests: DataFrame, zones: Mapping[str, str] = US_ZONES, business_zone: str = "et"
) -> DataFrame:
    """Add ``event_timestamp_<name>`` for each time zone, and the date in the business time zone."""
    ts_cols = {
        f"{EVENT_TIME}_{name}": to_local_time(EVENT_TIME, tz)
        for name, tz in zones.items()
    }
    business_day = ts_cols[f"{EVENT_TIME}_{business_zone}"].cast("date")
    return requests.withColumns(
        {**ts_cols, f"business_day_{business_zone}": business_day}
    )


def enrich_requests(requests: DataFrame, as_of: datetime) -> DataFrame:
    """Add a hash of query and user, the event's age in whole seconds and a normalized query."""
    query = col(QUERY)
    hash_input = concat_ws("|", nvl(query, lit("NULL")), nvl(USER, lit("")))
    is_empty = query.isNull() | (query == MISSING_QUERY) | (trim(query) == "")
    return requests.withColumns(
        {
            "request_fingerprint": sha2(hash_input, 256),
            "ingestion_lag_seconds": unix_seconds(lit(as_of))
            - unix_seconds(EVENT_TIME),
            "cleaned_query": when(is_empty, "EMPTY_QUERY").otherwise(
                collapse_whitespace(query)
            ),
        }
    )


def _extract_raw_fields(
    events: DataFrame, log_format: LogFormat, fields: tuple[str, ...]
) -> DataFrame:
    """Extract ``fields`` as strings, parsing each JSON document once and only if needed."""
    requests = events.where(is_request(log_format))
    # A projection per document keeps each generated method small enough for the JVM to compile.
    for document, field_cols in _build_parse_plan(log_format, fields):
        requests = (
            requests.select("*", document).select("*", *field_cols).drop(_DOCUMENT_COL)
        )
    raw_event = col("value_json").alias("raw_event")
    return requests.select(EVENT_TIME, *fields, raw_event, "arrived_at")


@cache
def _build_parse_plan(
    log_format: LogFormat, fields: tuple[str, ...]
) -> list[tuple[Column, list[Column]]]:
    """Build each document's parse and field expressions. Cached because building them is slow.

    ``value_json`` comes first, so a latency or status filter skips attribute parsing for most rows.
    """

    def select_keys(keys: Mapping[str, str], prefix: str) -> dict[str, str]:
        return {name: prefix + key for name, key in keys.items() if name in fields}

    prefix = log_format.key_prefix
    documents = (
        ("value_json", select_keys(VALUE_KEYS, prefix), select_keys(BODY_KEYS, "")),
        ("attributes_json", select_keys(ATTRIBUTE_KEYS, prefix), {}),
    )
    plan = []
    for document, top_keys, body_keys in documents:
        schema = build_string_schema(*top_keys.values())
        paths = {name: (key,) for name, key in top_keys.items()}
        if body_keys:
            schema.add(prefix + BODY_KEY, build_string_schema(*body_keys.values()))
            paths |= {name: (prefix + BODY_KEY, key) for name, key in body_keys.items()}
        if paths:
            parsed = with_pushdown_barrier(parse_document(document, schema)).alias(
                _DOCUMENT_COL
            )
            field_cols = [
                _extract_text(document, keys).alias(name)
                for name, keys in paths.items()
            ]
            plan.append((parsed, field_cols))
    return plan


def _extract_text(document: str, keys: Sequence[str]) -> Column:
    return extract_raw_field(
        reduce(getitem, keys, get_document_fields(col(_DOCUMENT_COL))), document, keys
    )


@cache
def _parse_number_lenient(name: str) -> Column:
    return parse_rounded_long(col(name))


def _is_malformed(text: Column) -> Column:
    return text.isNotNull() & parse_rounded_long(text).isNull()


def _parse_number_strict(name: str) -> Column:
    text = col(name)
    parse_error = raise_error(concat(lit(f"malformed {name}: "), text))
    return when(_is_malformed(text), parse_error).otherwise(parse_rounded_long(text))
