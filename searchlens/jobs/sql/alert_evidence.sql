WITH last_hour AS (FROM recent WHERE event_timestamp >= as_of - INTERVAL 1 HOUR),
readings(alert_name, entity, observed, threshold) AS (
    SELECT alert_name, NULL::VARCHAR, observed, threshold FROM ({{alert_sweep}})
    WHERE alert_name NOT IN ('user_abuse', 'stale_index', 'monitoring_stale', 'check_failures')
    UNION ALL
    SELECT 'user_abuse', user_name, count(*), 10000 FROM last_hour GROUP BY user_name
    UNION ALL
    SELECT 'stale_index', service_name, 1, 0
    FROM ({{freshness_status}}) WHERE freshness_status = 'STALE'
    UNION ALL
    SELECT 'monitoring_stale', check_name, 1, 0
    FROM ({{health_checks}}) WHERE health_status = 'CRITICAL'
    UNION ALL
    SELECT 'check_failures', suite_run_id, failed_tests, 0 FROM ({{check_run_summary}}), run
    WHERE completed_at BETWEEN as_of - INTERVAL 1 HOUR AND as_of
    UNION ALL
    SELECT 'service_p95', service_name, round(quantile_cont(response_time_ms, 0.95), 2), 3000
    FROM last_hour WHERE event_timestamp >= as_of - INTERVAL 15 MINUTE GROUP BY service_name
    UNION ALL
    SELECT 'guarded_error_spike', NULL, 100 * count(*) FILTER (status_code <> 200) / count(*), 5
    FROM last_hour WHERE event_timestamp >= as_of - INTERVAL 10 MINUTE HAVING count(*) > 10
    UNION ALL
    SELECT 'relative_volume', NULL, count(*), (
        SELECT count(*) * 3 / 24 FROM recent WHERE event_timestamp < recent.as_of - INTERVAL 1 DAY
    ) FROM last_hour
    UNION ALL
    SELECT 'caller_rate', concat(user_name, '/', role_name, '/', service_name), peak_rpm, 50
    FROM ({{abuse_detection}})
)
SELECT alert_name, as_of AS evaluated_at, entity, observed, threshold
FROM readings, run
WHERE observed > threshold
