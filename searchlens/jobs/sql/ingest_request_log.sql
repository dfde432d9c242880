SELECT event_timestamp, service_name, database_name, schema_name, user_name, role_name, query_text,
    response_time_ms, status_code, result_limit, request_id, session_id, operation_type, raw_event
FROM recent_filled
