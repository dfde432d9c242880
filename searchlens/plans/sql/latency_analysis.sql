SELECT service_name, date_trunc('hour', event_timestamp) AS hour_bucket,
    count(*) AS request_count,
    round(avg(response_time_ms)::DECIMAL(38, 10), 2)::DOUBLE AS avg_latency_ms,
    round(quantile_cont(response_time_ms, 0.5)::DECIMAL(38, 10), 2)::DOUBLE AS p50_ms,
    round(quantile_cont(response_time_ms, 0.9)::DECIMAL(38, 10), 2)::DOUBLE AS p90_ms,
    round(quantile_cont(response_time_ms, 0.95)::DECIMAL(38, 10), 2)::DOUBLE AS p95_ms,
    round(quantile_cont(response_time_ms, 0.99)::DECIMAL(38, 10), 2)::DOUBLE AS p99_ms,
    max(response_time_ms) AS max_latency_ms,
    count(*) FILTER (response_time_ms > 3000) AS critical_slow_count,
    count(*) FILTER (response_time_ms BETWEEN 1000 AND 3000) AS medium_slow_count,
    count(*) FILTER (response_time_ms < 1000) AS fast_count,
    round((100 * critical_slow_count / request_count)::DECIMAL(38, 10), 2)::DOUBLE
        AS pct_critical_slow,
    CASE WHEN p95_ms > 3000 THEN 'CRITICAL' WHEN p95_ms > 1500 THEN 'DEGRADED'
        WHEN p95_ms > 1000 THEN 'ACCEPTABLE' ELSE 'HEALTHY' END AS latency_health
FROM recent
WHERE response_time_ms > 0
GROUP BY service_name, hour_bucket
