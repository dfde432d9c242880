SELECT service_name, user_name, event_timestamp, response_time_ms,
    CASE WHEN response_time_ms <= 500 THEN 'FAST (<500ms)'
        WHEN response_time_ms <= 1000 THEN 'LOW (500ms-1s)'
        WHEN response_time_ms <= 3000 THEN 'MEDIUM (1-3s)'
        WHEN response_time_ms <= 5000 THEN 'HIGH (3-5s)'
        ELSE 'CRITICAL (>5s)' END AS latency_bucket,
    query_text
FROM recent_filled
WHERE response_time_ms > 0
