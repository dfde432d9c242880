SELECT test_suite_run_id AS suite_run_id,
    min(executed_at) AS started_at,
    max(executed_at) AS completed_at,
    count(*) AS total_tests,
    count(*) FILTER (passed) AS passed_tests,
    count(*) FILTER (passed IS NOT TRUE) AS failed_tests,
    round((100 * passed_tests / total_tests)::DECIMAL(38, 10), 1)::DOUBLE AS pass_rate_pct,
    if(failed_tests > 0, 'HAS_FAILURES', 'ALL_PASSED') AS overall_status
FROM check_results
GROUP BY test_suite_run_id
