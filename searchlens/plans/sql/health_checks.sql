WITH ages AS (
    SELECT 'DAILY_AGGREGATION' AS check_name, max(metric_date)::TIMESTAMP AS newest,
        26 AS fine_hours, 'STALE' AS lagging, 48 AS critical_hours
    FROM rollup_archive
    UNION ALL
    SELECT 'EVENT_FLOW', max(event_timestamp), 1, 'WARNING', 2
    FROM requests
    WHERE event_timestamp <= as_of
)
SELECT check_name, newest::DATE AS last_success_date,
    date_diff('hour', date_trunc('hour', newest), as_of) AS hours_since_last_run,
    CASE WHEN hours_since_last_run > critical_hours THEN 'CRITICAL'
        WHEN hours_since_last_run > fine_hours THEN lagging ELSE 'HEALTHY' END AS health_status
FROM ages, run
UNION ALL
SELECT 'STREAM_LAG', as_of::DATE, NULL,
    CASE WHEN EXISTS (
        FROM raw_events WHERE arrived_at > as_of - INTERVAL 5 MINUTE AND arrived_at <= as_of
    ) THEN 'PENDING_DATA' ELSE 'CAUGHT_UP' END
FROM run
