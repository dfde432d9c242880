SELECT service_name, database_name, schema_name,
    min(event_timestamp) AS first_seen,
    max(event_timestamp) AS last_seen,
    count(*) AS total_requests,
    count(DISTINCT user_name) AS unique_users,
    count(DISTINCT role_name) AS unique_roles,
    round(avg(response_time_ms)::DECIMAL(38, 10), 2)::DOUBLE AS avg_latency_ms,
    CASE WHEN last_seen >= as_of - INTERVAL 1 DAY THEN 'ACTIVE'
        WHEN last_seen >= as_of - INTERVAL 7 DAY THEN 'LOW_ACTIVITY'
        ELSE 'INACTIVE' END AS service_status
FROM filled
WHERE event_timestamp <= as_of AND service_name IS NOT NULL
GROUP BY service_name, database_name, schema_name, as_of
