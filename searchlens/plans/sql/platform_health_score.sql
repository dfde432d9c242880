WITH latest AS (FROM ({{check_run_summary}}) ORDER BY started_at DESC, suite_run_id DESC LIMIT 1),
figures AS (
    SELECT as_of AS measured_at,
        (SELECT pass_rate_pct FROM latest) AS test_pass_rate,
        (SELECT count(*) FROM recent) AS events_in_window,
        (SELECT count(DISTINCT service_name) FROM recent
            WHERE event_timestamp >= recent.as_of - INTERVAL 1 DAY) AS active_services,
        (SELECT count(*) FROM ({{health_checks}}) WHERE health_status = 'HEALTHY')
            AS healthy_checks,
        3::BIGINT AS total_checks
    FROM run
)
SELECT *, round(100 * healthy_checks / total_checks) AS health_pct,
    CASE WHEN test_pass_rate >= 80 AND health_pct >= 50 THEN 'GOOD'
        WHEN test_pass_rate >= 60 THEN 'DEGRADED' ELSE 'CRITICAL' END AS overall_health_grade
FROM figures
