SELECT date_trunc('hour', event_timestamp) AS hour_bucket,
    count(*) AS total_events,
    count(*) FILTER (is_request) AS search_events,
    round((100 * search_events / total_events)::DECIMAL(38, 10), 2)::DOUBLE AS pct_valid_events,
    count(*) FILTER (NOT json_exists(attributes, '$."ai.obs.object.name"')) AS null_service_name,
    count(*) FILTER (NOT json_exists(payload, '$."ai.obs.response_time_ms"')) AS null_latency,
    count(*) FILTER (NOT json_exists(payload, '$."ai.obs.response_status_code"'))
        AS null_status_code,
    CASE WHEN null_service_name * 20 > total_events THEN 'FAIL'
        WHEN null_latency * 10 > total_events THEN 'WARNING'
        ELSE 'PASS' END AS data_quality_status
FROM log_events
WHERE event_timestamp BETWEEN as_of - INTERVAL 1 DAY AND as_of
GROUP BY hour_bucket
