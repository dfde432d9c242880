-- The relations that all statements build on, under the default settings.
WITH run AS (
    SELECT TIMESTAMP '2025-11-05 15:00:00' AS as_of, TIMESTAMP '2025-09-24 00:00:00' AS began
),
log_events AS (
    SELECT raw_events.*, as_of,
        CASE WHEN json_valid(attributes_json) THEN attributes_json ELSE '{}' END AS attributes,
        CASE WHEN json_valid(value_json) THEN value_json ELSE '{}' END AS payload,
        coalesce(
            json_extract_string(CASE WHEN json_valid(record_json) THEN record_json END, '$.name')
                = 'SEARCH_REQUEST',
            false
        ) AS is_request
    FROM raw_events, run
),
request_texts AS (
    SELECT event_timestamp, arrived_at, as_of, value_json AS raw_event,
        json_extract_string(attributes, '$."ai.obs.object.name"') AS service_name,
        json_extract_string(attributes, '$."ai.obs.database.name"') AS database_name,
        json_extract_string(attributes, '$."ai.obs.schema.name"') AS schema_name,
        json_extract_string(attributes, '$."ai.obs.user.name"') AS user_name,
        json_extract_string(attributes, '$."ai.obs.role.name"') AS role_name,
        json_extract_string(payload, '$."ai.obs.request_body".query') AS query_text,
        json_extract_string(payload, '$."ai.obs.response_time_ms"') AS response_time_ms,
        json_extract_string(payload, '$."ai.obs.response_status_code"') AS status_code,
        json_extract_string(payload, '$."ai.obs.request_body".limit') AS result_limit,
        json_extract_string(payload, '$."ai.obs.request_body".request_id') AS request_id,
        json_extract_string(payload, '$."ai.obs.request_body".session_id') AS session_id,
        json_extract_string(payload, '$."ai.obs.operation_type"') AS operation_type
    FROM log_events
    WHERE is_request
),
number_format AS (SELECT '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AS number_pattern),
requests AS (
    SELECT request_texts.* REPLACE (
        CASE WHEN regexp_full_match(response_time_ms, number_pattern)
            THEN TRY_CAST(response_time_ms AS BIGINT) END AS response_time_ms,
        CASE WHEN regexp_full_match(status_code, number_pattern)
            THEN TRY_CAST(status_code AS BIGINT) END AS status_code,
        CASE WHEN regexp_full_match(result_limit, number_pattern)
            THEN TRY_CAST(result_limit AS BIGINT) END AS result_limit
    )
    FROM request_texts, number_format
),
filled AS (
    SELECT * REPLACE (
        coalesce(query_text, 'NULL_QUERY') AS query_text,
        coalesce(response_time_ms, -1) AS response_time_ms,
        coalesce(status_code, -1) AS status_code
    )
    FROM requests
),
recent AS (FROM requests WHERE event_timestamp BETWEEN as_of - INTERVAL 7 DAY AND as_of),
recent_filled AS (FROM filled WHERE event_timestamp BETWEEN as_of - INTERVAL 7 DAY AND as_of),
settled AS (FROM recent_filled WHERE event_timestamp <= as_of - INTERVAL 3 MINUTE),
minutes AS (
    SELECT minute_no, began + to_minutes(minute_no) AS tick
    FROM (SELECT began, unnest(generate_series(1, date_diff('minute', began, as_of))) AS minute_no
        FROM run)
),
patterns AS (
    SELECT '\d{3}-\d{2}-\d{4}' AS ssn,
        '\d{4}([- ]?\d{4}){3}' AS card,
        'password|passwd|pwd|secret|token' AS credential,
        '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}' AS email,
        '[^\n\r\x{85}\x{2028}\x{2029}]' AS any_in_line,
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals
)
