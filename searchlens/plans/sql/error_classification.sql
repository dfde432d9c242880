SELECT status_code,
    CASE WHEN status_code = 429 THEN 'RATE_LIMITED'
        WHEN status_code IN (401, 403) THEN 'AUTH_ERROR'
        WHEN status_code // 100 = 4 THEN 'CLIENT_ERROR'
        WHEN status_code // 100 = 5 THEN 'SERVER_ERROR'
        ELSE 'UNKNOWN' END AS error_category,
    service_name, date_trunc('hour', event_timestamp) AS hour_bucket,
    count(*) AS occurrences,
    count(DISTINCT user_name) AS affected_users,
    count(DISTINCT query_text) AS distinct_queries
FROM recent_filled
WHERE status_code NOT IN (200, -1)
GROUP BY status_code, service_name, hour_bucket
