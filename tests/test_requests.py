"""Tests for parsing raw events into typed requests. The malformed JSON documents are synthetic."""

from __future__ import annotations

import hashlib
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from searchlens import LogFormat
from searchlens.operators.log_quality import check_key_presence
from searchlens.operators.requests import (
    LATENCY,
    enrich_requests,
    find_malformed_numbers,
    parse_requests,
    with_defaults,
    with_local_times,
)
from searchlens.settings import DEFAULTS
from tests.building import ABSENT, ago, event, create_feed_df, request, requests
from tests.comparing import collect_as_map, collect_single_row, collect_sorted_rows


def create_raw_events_df(spark, *events):
    return create_feed_df(spark, "raw_events", events)


def test_numbers_round_half_away_from_zero_and_invalid_values_are_null(spark):
    cases = [
        (12, 12),
        ("12", 12),
        (12.5, 13),
        ("12.5", 13),
        (12.499, 12),
        (-2.5, -3),
        ("1e3", 1000),
        (2**63 - 1, 2**63 - 1),
        (2**63, None),
        *(
            (invalid, None)
            for invalid in ("12ms", "1,204", "", "NaN", "١٢", True, None, ABSENT, [1])
        ),
    ]
    events = (
        event(user=str(n), latency=raw_value) for n, (raw_value, _) in enumerate(cases)
    )
    parsed = collect_as_map(
        parse_requests(create_raw_events_df(spark, *events)),
        "user_name",
        "response_time_ms",
    )
    assert parsed == {str(n): expected for n, (_, expected) in enumerate(cases)}


def test_text_fields_preserve_strings_and_stringify_other_values(spark):
    cases = [
        (' a\t"b"\n😀 ', ' a\t"b"\n😀 '),
        ("", ""),
        (40417, "40417"),
        (True, "true"),
    ]
    events = (
        event(user=str(n), query=raw_value) for n, (raw_value, _) in enumerate(cases)
    )
    parsed = collect_as_map(
        parse_requests(create_raw_events_df(spark, *events)), "user_name", "query_text"
    )
    assert parsed == {str(n): expected for n, (_, expected) in enumerate(cases)}


def test_json_literals_preserve_original_formatting(spark):
    literals = ["1.50", "1e3", "-0", "4111111111111111.0", "1E400"]
    literals += ['{ "a" : [1.0, "}\\""] }', "[ ]"]
    cases = {f'"query": {literal} ': literal for literal in literals} | {
        '"query":"1.50"': "1.50",
        '"x":{"query":9.0},"q\\u0075ery":2.50,"y":"\\"query\\":3.0"': "2.50",
        '"query":1.0,"query":2.00': "2.00",
        f'"pad":"{"\\n" * 50_000}","query":[{"1.0," * 50_000}2]': f"[{'1.0,' * 50_000}2]",
    }
    events = (
        event(user=str(n)) | {"value_json": '{"ai.obs.request_body": {%s}}' % body}
        for n, body in enumerate(cases)
    )
    parsed = collect_as_map(
        parse_requests(create_raw_events_df(spark, *events)), "user_name", "query_text"
    )
    assert parsed == {str(n): expected for n, expected in enumerate(cases.values())}


def test_numbers_are_rounded_without_float_precision_loss(spark):
    value_json = '{"ai.obs.response_time_ms":12.49999999999999999999}'
    assert (
        collect_single_row(
            parse_requests(
                create_raw_events_df(spark, event() | {"value_json": value_json})
            )
        )[LATENCY]
        == 12
    )


@pytest.mark.parametrize(
    "tail", [',"x":1', ",{}", '],"x":[{}', "]}", ',"complete":true}']
)
def test_json_with_trailing_content_yields_no_keys(spark, tail):
    valid_event = event()
    json_columns = ("record_json", "attributes_json", "value_json")
    events_df = create_raw_events_df(
        spark,
        *(valid_event | {name: valid_event[name] + tail} for name in json_columns),
    )
    assert collect_sorted_rows(parse_requests(events_df), "user_name", LATENCY) == [
        ("ann", None),
        (None, 100),
    ]
    key_presence = collect_sorted_rows(
        check_key_presence(events_df), "has_service", "has_latency"
    )
    assert key_presence == [(False, True), (True, False), (True, True)]


def test_request_filter_requires_exact_top_level_event_name(spark):
    records = {
        '{"name":"SEARCH_REQUEST"}': True,
        '{ "level": 1, "name": "SEARCH\\u005fREQUEST" }': True,
        '{"name":"search_request"}': False,
        '{"name":"SEARCH_REQUEST_PLAN"}': False,
        '{"parent":{"name":"SEARCH_REQUEST"}}': False,
        '{"name":"SEARCH_REQUEST","lev': False,
        "{'name':'SEARCH_REQUEST'}": False,
        '[{"name":"SEARCH_REQUEST"}]': False,
    }
    events = (event(query=record) | {"record_json": record} for record in records)
    matched_rows = collect_sorted_rows(
        parse_requests(create_raw_events_df(spark, *events)), "query_text"
    )
    assert matched_rows == sorted(
        (record,) for record, is_request in records.items() if is_request
    )


def test_malformed_json_nulls_only_its_own_fields(spark):
    valid_event = event()
    value_json = valid_event["value_json"]
    malformed_values = [
        None,
        "",
        value_json[:-1],
        value_json + "}",
        value_json + " x",
        f"[{value_json}]",
        "null",
    ]
    parsed_df = parse_requests(
        create_raw_events_df(
            spark, *(valid_event | {"value_json": text} for text in malformed_values)
        )
    )
    columns = ("service_name", "query_text", "response_time_ms", "status_code")
    assert collect_sorted_rows(parsed_df, *columns) == [
        ("shop", None, None, None)
    ] * len(malformed_values)
    assert set(collect_sorted_rows(with_defaults(parsed_df), *columns)) == {
        ("shop", "NULL_QUERY", -1, -1)
    }


def test_non_object_request_body_yields_no_keys(spark):
    bodies = ['"{\\"query\\":\\"x\\"}"', '[{"query":"x"}]', "[]", "7", '""', "null"]
    template = '{"ai.obs.response_status_code":503,"ai.obs.request_body":%s,'
    values = (template % body + '"ai.obs.response_time_ms":5}' for body in bodies)
    parsed_df = parse_requests(
        create_raw_events_df(
            spark, *(event() | {"value_json": value} for value in values)
        )
    )
    columns = ("query_text", "status_code", "response_time_ms")
    assert collect_sorted_rows(parsed_df, *columns) == [(None, 503, 5)] * len(bodies)


def test_key_prefix_and_event_name_are_configurable(spark):
    events_df = create_raw_events_df(
        spark, event(name="FIND", prefix="x.", user="bob"), event()
    )
    parsed_df = parse_requests(events_df, LogFormat("x.", "FIND"))
    assert collect_sorted_rows(parsed_df, "user_name", "response_time_ms") == [
        ("bob", 100)
    ]


def test_strict_parsing_raises_on_numbers_reported_as_malformed(spark):
    valid_df = create_raw_events_df(
        spark, event(latency=ABSENT, status="200", limit=None)
    )
    assert (
        collect_single_row(parse_requests(valid_df, strict=True))["response_time_ms"]
        is None
    )
    assert collect_sorted_rows(find_malformed_numbers(valid_df)) == []

    malformed_df = create_raw_events_df(spark, event(latency="12ms", limit=True))
    rejected_rows = collect_sorted_rows(
        find_malformed_numbers(malformed_df), "field_name", "raw_text"
    )
    assert rejected_rows == [("response_time_ms", "12ms"), ("result_limit", "true")]
    with pytest.raises(SparkRuntimeException, match="malformed response_time_ms: 12ms"):
        parse_requests(malformed_df, strict=True).collect()


def test_distinct_timestamps_map_to_same_local_time_when_dst_ends(spark):
    requests_df = requests(
        spark, [request(datetime(2025, 11, 2, hour, 30)) for hour in (3, 5, 6)]
    )
    assert collect_sorted_rows(
        with_local_times(requests_df), "event_timestamp_et", "business_day_et"
    ) == [
        (datetime(2025, 11, 1, 23, 30), date(2025, 11, 1)),
        (datetime(2025, 11, 2, 1, 30), date(2025, 11, 2)),
        (datetime(2025, 11, 2, 1, 30), date(2025, 11, 2)),
    ]


def test_enrichment_adds_fingerprint_ingestion_lag_and_cleaned_query(spark):
    cleaned_queries = {
        "  ": "EMPTY_QUERY",
        "NULL_QUERY": "EMPTY_QUERY",
        "\t": " ",
        " a \n B": " a B",
    }
    rows = (
        request(ago(seconds=1.5), query_text=text, user_name=None)
        for text in cleaned_queries
    )
    enriched_df = enrich_requests(requests(spark, rows), DEFAULTS.as_of)
    assert collect_as_map(enriched_df, "query_text", "cleaned_query") == cleaned_queries
    assert set(
        collect_sorted_rows(enriched_df, "request_fingerprint", "ingestion_lag_seconds")
    ) == {
        (hashlib.sha256(f"{text}|".encode()).hexdigest(), 2) for text in cleaned_queries
    }
