SELECT role_name AS tenant_identifier, service_name, event_timestamp::DATE AS usage_date,
    count(*) AS daily_requests,
    count(DISTINCT user_name) AS active_users,
    round(avg(response_time_ms)::DECIMAL(38, 10), 2)::DOUBLE AS avg_latency_ms,
    round(quantile_cont(response_time_ms, 0.95)::DECIMAL(38, 10), 2)::DOUBLE AS p95_latency_ms,
    count(*) FILTER (status_code <> 200) AS error_count,
    round((100 * error_count / daily_requests)::DECIMAL(38, 10), 2)::DOUBLE AS error_rate_pct
FROM filled
WHERE event_timestamp BETWEEN as_of - INTERVAL 1 MONTH AND as_of
GROUP BY role_name, service_name, usage_date
