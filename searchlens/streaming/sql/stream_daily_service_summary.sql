SELECT hour_bucket::DATE AS day_bucket, service_name,
    sum(request_count)::BIGINT AS daily_requests,
    count(DISTINCT user_name) AS daily_active_users,
    round(avg(avg_latency_ms::DECIMAL(38, 2))::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    max(p95_ms) AS peak_p95_ms,
    sum(error_count)::BIGINT AS daily_errors,
    round((100 * daily_errors / daily_requests)::DECIMAL(38, 10), 2)::DOUBLE
        AS daily_error_rate_pct
FROM ({{stream_hourly_metrics}})
GROUP BY day_bucket, service_name
