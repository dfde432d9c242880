WITH last_hour AS (FROM recent_filled WHERE event_timestamp >= as_of - INTERVAL 1 HOUR),
last_minutes AS (FROM last_hour WHERE event_timestamp >= as_of - INTERVAL 5 MINUTE),
readings(alert_name, observed, threshold) AS (
    SELECT 'latency_spike', count(*)::DOUBLE, 5::DOUBLE
    FROM last_minutes WHERE response_time_ms > 3000
    UNION ALL
    SELECT 'error_spike', avg(100 * (status_code <> 200)::INT), 5 FROM last_minutes
    UNION ALL
    SELECT 'volume_spike', count(*), 10000 FROM last_hour
    UNION ALL
    SELECT 'seasonal_volume', count(*), (
        SELECT spike_threshold FROM ({{volume_baseline}}), run
        WHERE dow = dayofweek(run.as_of) AND hr = hour(run.as_of)
    ) FROM last_hour
    UNION ALL
    SELECT 'user_abuse', count(*), 0
    FROM (SELECT user_name FROM last_hour GROUP BY user_name HAVING count(*) > 10000)
    UNION ALL
    SELECT 'stale_index', count(*), 0 FROM ({{freshness_status}}) WHERE freshness_status = 'STALE'
    UNION ALL
    SELECT 'monitoring_stale', count(*), 0 FROM ({{health_checks}}) WHERE health_status = 'CRITICAL'
    UNION ALL
    SELECT 'check_failures', count(*), 0 FROM ({{check_run_summary}}), run
    WHERE failed_tests > 0 AND completed_at BETWEEN as_of - INTERVAL 1 HOUR AND as_of
    UNION ALL
    SELECT 'daily_cost', sum(credits_used), 10 FROM metering, run
    WHERE warehouse_name = 'monitor_wh' AND start_time BETWEEN as_of::DATE AND as_of
    UNION ALL
    SELECT 'silence', (count(*) = 0)::INT, 0
    FROM last_hour WHERE event_timestamp >= as_of - INTERVAL 30 MINUTE
)
SELECT *, coalesce(observed > threshold, false) AS fired FROM readings
