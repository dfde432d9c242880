WITH latest AS (FROM ({{check_run_summary}}) ORDER BY started_at DESC, suite_run_id DESC LIMIT 1),
traffic AS (
    SELECT count(*) AS total_requests,
        count(DISTINCT service_name) AS distinct_services,
        count(DISTINCT user_name) AS distinct_users,
        round(avg(response_time_ms)::DECIMAL(38, 10), 1)::DOUBLE AS avg_latency_ms,
        round(avg(100 * (status_code <> 200)::INT)::DECIMAL(38, 10), 1)::DOUBLE AS error_rate_pct,
        if(round(quantile_cont(response_time_ms, 0.95), 6) > 1500, 'BREACHED', 'COMPLIANT')
            AS p95_status,
        if(round(quantile_cont(response_time_ms, 0.99), 6) > 3000, 'BREACHED', 'COMPLIANT')
            AS p99_status,
        if(error_rate_pct > 1, 'BREACHED', 'COMPLIANT') AS error_status,
        coalesce(error_rate_pct > 5, false) AS error_highlight
    FROM recent_filled
),
checks AS (
    SELECT count(*) AS total_tests,
        count(*) FILTER (passed) AS passed_tests,
        count(*) FILTER (NOT passed) AS failed_tests,
        round(avg(100 * (passed IS TRUE)::INT)::DECIMAL(38, 10))::DOUBLE AS pass_rate_pct
    FROM check_results JOIN latest ON test_suite_run_id = suite_run_id
)
FROM traffic, checks
