SELECT service_name, date_trunc('hour', event_timestamp) AS hour_bucket,
    count(*) AS request_count,
    avg(result_limit) AS avg_result_limit,
    count(*) FILTER (coalesce(result_limit, 0) = 0) AS no_limit_requests,
    avg(response_time_ms) AS avg_latency_ms,
    quantile_cont(response_time_ms, 0.5) AS p50_ms,
    quantile_cont(response_time_ms, 0.95) AS p95_ms,
    count(*) FILTER (status_code <> 200) AS error_count,
    count(DISTINCT query_text) AS unique_queries,
    request_count - unique_queries AS repeated_queries,
    round((100 * repeated_queries / request_count)::DECIMAL(38, 10), 2)::DOUBLE
        AS query_repetition_pct
FROM settled
GROUP BY service_name, hour_bucket
