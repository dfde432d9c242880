WITH RECURSIVE closed AS MATERIALIZED (FROM ({{stream_live_service_metrics}})),
signals AS MATERIALIZED (
    SELECT service_name, window_end, 100 * error_count / request_count AS rate
    FROM closed
    WHERE 20 * error_count > request_count
),
firings AS (
    SELECT service_name, min(window_end) AS fired_at, arg_min(rate, window_end) AS rate,
        1::BIGINT AS fire_count
    FROM signals
    GROUP BY service_name
    UNION ALL
    SELECT firings.service_name, min(window_end), arg_min(signals.rate, window_end), fire_count + 1
    FROM firings
    JOIN signals ON signals.service_name IS NOT DISTINCT FROM firings.service_name
        AND window_end >= fired_at + INTERVAL 15 MINUTE
    GROUP BY firings.service_name, fire_count
),
quiet AS (
    SELECT service_name, window_end + INTERVAL 5 MINUTE AS quiet_at FROM signals
    EXCEPT SELECT service_name, window_end FROM signals
),
resolutions AS (
    SELECT firings.service_name, min(quiet_at) AS resolved_at, fire_count
    FROM firings
    JOIN quiet
        ON quiet.service_name IS NOT DISTINCT FROM firings.service_name AND quiet_at > fired_at
    WHERE quiet_at <= (SELECT max(window_end) FROM closed)
    GROUP BY firings.service_name, fire_count
)
SELECT service_name, fired_at AS changed_at, 'FIRING' AS new_state, rate AS error_rate_pct,
    fire_count
FROM firings
UNION ALL
SELECT service_name, resolved_at, 'RESOLVED', NULL, max(fire_count)
FROM resolutions
GROUP BY service_name, resolved_at
