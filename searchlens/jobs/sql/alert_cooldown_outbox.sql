WITH RECURSIVE signals AS MATERIALIZED (
    FROM ({{alert_spike_replay}}) WHERE alert_name <> 'guarded_error_spike'
),
firings AS (
    SELECT alert_name, min(evaluated_at) AS fired_at, 1::BIGINT AS fire_count
    FROM signals
    GROUP BY alert_name
    UNION ALL
    SELECT firings.alert_name, min(evaluated_at), fire_count + 1
    FROM firings
    JOIN signals
        ON signals.alert_name = firings.alert_name AND evaluated_at >= fired_at + INTERVAL 15 MINUTE
    GROUP BY firings.alert_name, fire_count
)
SELECT firings.alert_name, fired_at, observed, fire_count
FROM firings JOIN signals ON signals.alert_name = firings.alert_name AND evaluated_at = fired_at
