SELECT service_name, date_trunc('hour', event_timestamp) AS hour_bucket,
    count(*) AS request_count,
    avg(response_time_ms) AS avg_latency_ms,
    quantile_cont(response_time_ms, 0.5) AS p50_latency_ms,
    quantile_cont(response_time_ms, 0.95) AS p95_latency_ms,
    quantile_cont(response_time_ms, 0.99) AS p99_latency_ms,
    max(response_time_ms) AS max_latency_ms,
    count(*) FILTER (status_code <> 200) AS error_count,
    round((100 * error_count / request_count)::DECIMAL(38, 10), 2)::DOUBLE AS error_rate_pct
FROM recent_filled
GROUP BY service_name, hour_bucket
