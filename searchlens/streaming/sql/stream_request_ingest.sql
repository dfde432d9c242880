SELECT event_timestamp, service_name, database_name, schema_name, user_name, role_name, query_text,
    response_time_ms, status_code, result_limit, operation_type
FROM requests
