WITH latest AS (FROM ({{check_run_summary}}) ORDER BY started_at DESC, suite_run_id DESC LIMIT 1)
SELECT test_run_id, test_category, test_id, test_name, test_description, expected_result,
    actual_result, execution_time_ms, executed_at
FROM check_results JOIN latest ON test_suite_run_id = suite_run_id
WHERE NOT passed
