WITH days AS (
    SELECT event_timestamp::DATE AS metric_date, service_name,
        count(*) AS total_requests,
        count(DISTINCT user_name) AS unique_users,
        round(avg(response_time_ms)::DECIMAL(38, 10), 2)::DOUBLE AS avg_latency_ms,
        round(quantile_cont(response_time_ms, 0.95)::DECIMAL(38, 10), 2)::DOUBLE AS p95_latency_ms,
        count(*) FILTER (status_code <> 200) AS error_count,
        round((100 * error_count / total_requests)::DECIMAL(38, 10), 2)::DOUBLE AS error_rate_pct
    FROM requests
    WHERE metric_date BETWEEN DATE '2025-09-24' AND DATE '2025-11-04'
    GROUP BY metric_date, service_name
)
SELECT days.*, total_requests * coalesce(credit_per_req, 0.001) AS total_estimated_credits
FROM days
LEFT JOIN LATERAL (
    SELECT credit_per_req
    FROM pricing
    WHERE service_type = 'SEARCH'
        AND metric_date BETWEEN effective_from AND coalesce(effective_to, metric_date)
    ORDER BY effective_from DESC, credit_per_req DESC NULLS LAST
    LIMIT 1
) ON true
