"""Input feed schemas. Timestamps are stored without a time zone and interpreted as UTC."""

FEED_SCHEMAS = {
    "raw_events": """
        event_timestamp timestamp, record_json string, attributes_json string, value_json string,
        arrived_at timestamp
    """,
    "usage_daily": """
        usage_date timestamp, database_name string, schema_name string, service_name string,
        consumption_type string, credits decimal(38,9), model_name string, tokens string
    """,
    "serving_hourly": """
        start_time timestamp, end_time timestamp, service_name string, database_name string,
        schema_name string, credits decimal(38,9), service_id bigint
    """,
    "metering": "start_time timestamp, warehouse_name string, credits_used decimal(38,9)",
    "pricing": "service_type string, credit_per_req double, effective_from date, effective_to date",
    "query_log": "query_id string, role_name string, query_text string",
    "access_log": """
        query_id string, query_start_time timestamp, user_name string,
        direct_objects_accessed array<struct<object_name: string>>
    """,
    "slas": """
        service_name string, sla_metric string, threshold_value double, severity string,
        created_at timestamp, updated_at timestamp
    """,
    "sla_edits": """
        edit_id bigint, edited_at timestamp, edited_by string, edit_kind string,
        service_name string, sla_metric string, threshold_value double, severity string
    """,
    "rollup_archive": """
        metric_date date, service_name string, user_name string, role_name string,
        total_requests bigint, avg_latency_ms double, p50_latency_ms double, p95_latency_ms double,
        p99_latency_ms double, max_latency_ms double, error_count bigint, error_rate_pct double,
        unique_queries bigint, ingested_at timestamp
    """,
    "freshness_log": """
        check_timestamp timestamp, service_name string, database_name string, schema_name string,
        target_lag string, indexing_state string, raw_metadata string
    """,
    "check_results": """
        test_run_id string, test_suite_run_id string, test_category string, test_id string,
        test_name string, test_description string, expected_result string, actual_result string,
        passed boolean, execution_time_ms bigint, error_message string, executed_at timestamp,
        executed_by string
    """,
    "documents": "doc_id bigint, text string",
}

# A parsed search request.
REQUEST_SCHEMA = """
    event_timestamp timestamp, service_name string, database_name string, schema_name string,
    user_name string, role_name string, query_text string, response_time_ms bigint,
    status_code bigint, result_limit bigint, request_id string, session_id string,
    operation_type string
"""

# Alert state columns, which follow the key column (alert name or service).
ALERT_STATE_SCHEMA = """
    last_fired timestamp, last_resolved timestamp, current_state string, fire_count bigint
"""

# Running aggregates updated by later batches. These columns follow the grouping keys.
TOTALS_SCHEMA = """
    request_count bigint, timed_count bigint, latency_total decimal(38,0), max_latency_ms bigint,
    error_count bigint, slow_count bigint
"""
