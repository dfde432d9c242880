WITH today AS (FROM recent_filled WHERE event_timestamp >= as_of - INTERVAL 1 DAY)
SELECT 'TOTAL_REQUESTS_7D' AS metric_name, (SELECT count(*) FROM recent)::VARCHAR AS metric_value,
    'Searches served over the past week' AS description
UNION ALL
SELECT 'UNIQUE_USERS_7D', (SELECT count(DISTINCT user_name) FROM recent)::VARCHAR,
    'People and programs that searched over the past week'
UNION ALL
SELECT 'ERROR_RATE_24H',
    (SELECT avg(100 * (status_code <> 200)::INT) FROM today)
        ::DECIMAL(38, 10)::DECIMAL(5, 2)::VARCHAR,
    'Percentage of the past day''s searches that failed'
UNION ALL
SELECT 'P95_LATENCY_24H',
    (SELECT quantile_cont(response_time_ms, 0.95) FROM today WHERE response_time_ms > 0)
        ::DECIMAL(38, 6)::DECIMAL(38, 0)::VARCHAR,
    'Milliseconds within which 95% of the past day''s searches finished'
UNION ALL
SELECT 'ACTIVE_SERVICES', (SELECT count(DISTINCT service_name) FROM today)::VARCHAR,
    'Services that took a search over the past day'
