SELECT date_trunc('week', day_bucket)::DATE AS week_start, service_name,
    sum(daily_requests)::BIGINT AS weekly_requests,
    sum(daily_active_users)::BIGINT AS weekly_active_users,
    round(avg(avg_latency_ms::DECIMAL(38, 2))::DECIMAL(38, 9), 2)::DOUBLE AS avg_latency_ms,
    max(peak_p95_ms) AS peak_p95_ms,
    sum(daily_errors)::BIGINT AS weekly_errors,
    round((100 * weekly_errors / weekly_requests)::DECIMAL(38, 10), 2)::DOUBLE
        AS weekly_error_rate_pct
FROM ({{stream_daily_service_summary}})
GROUP BY week_start, service_name
