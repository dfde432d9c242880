WITH newest AS (
    SELECT json_keys(attributes) || json_keys(payload) AS present_keys
    FROM log_events
    WHERE is_request AND event_timestamp BETWEEN as_of - INTERVAL 1 HOUR AND as_of
    ORDER BY event_timestamp DESC, attributes_json NULLS LAST, value_json NULLS LAST
    LIMIT 100
),
expected AS (
    SELECT 'ai.obs.' || unnest(['object', 'database', 'schema', 'user', 'role']) || '.name'
        AS field_path, 'STRING' AS expected_type
    UNION ALL
    SELECT 'ai.obs.response_' || unnest(['time_ms', 'status_code']), 'NUMBER'
)
SELECT field_path, expected_type,
    count(*) FILTER (list_contains(present_keys, field_path)) AS present_count,
    count(*) AS total_sampled,
    round((100 * present_count / total_sampled)::DECIMAL(38, 10), 2)::DOUBLE AS presence_pct,
    CASE WHEN presence_pct >= 95 THEN 'HEALTHY' WHEN presence_pct >= 50 THEN 'PARTIAL'
        WHEN presence_pct > 0 THEN 'DEGRADED' ELSE 'MISSING' END AS drift_status
FROM expected, newest
GROUP BY field_path, expected_type
