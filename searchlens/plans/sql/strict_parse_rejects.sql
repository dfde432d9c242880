WITH field_values AS (
    SELECT event_timestamp, service_name,
        unnest(['response_time_ms', 'status_code', 'result_limit']) AS field_name,
        unnest([response_time_ms, status_code, result_limit]) AS raw_text
    FROM request_texts
    WHERE event_timestamp BETWEEN as_of - INTERVAL 7 DAY AND as_of
)
SELECT field_values.*
FROM field_values, number_format
WHERE raw_text IS NOT NULL
    AND NOT (regexp_full_match(raw_text, number_pattern) AND TRY_CAST(raw_text AS BIGINT) NOTNULL)
