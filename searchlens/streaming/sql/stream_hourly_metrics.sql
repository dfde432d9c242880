SELECT date_trunc('hour', event_timestamp) AS hour_bucket, service_name, user_name, role_name,
    count(*) AS request_count,
    round(avg(response_time_ms)::DECIMAL(38, 10), 2)::DOUBLE AS avg_latency_ms,
    round(quantile_cont(response_time_ms, 0.5)::DECIMAL(38, 10), 2)::DOUBLE AS p50_ms,
    round(quantile_cont(response_time_ms, 0.95)::DECIMAL(38, 10), 2)::DOUBLE AS p95_ms,
    round(quantile_cont(response_time_ms, 0.99)::DECIMAL(38, 10), 2)::DOUBLE AS p99_ms,
    max(response_time_ms) AS max_latency_ms,
    count(*) FILTER (status_code <> 200) AS error_count,
    round((100 * error_count / request_count)::DECIMAL(38, 10), 2)::DOUBLE AS error_rate_pct,
    count(DISTINCT query_text) AS unique_queries
FROM settled
GROUP BY hour_bucket, service_name, user_name, role_name
