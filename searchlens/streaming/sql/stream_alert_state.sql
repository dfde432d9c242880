WITH RECURSIVE ticks AS (SELECT tick FROM minutes WHERE minute_no % 5 = 0),
signals AS MATERIALIZED (
    SELECT service_name, tick
    FROM ticks JOIN filled ON event_timestamp >= tick - INTERVAL 5 MINUTE AND event_timestamp < tick
    WHERE service_name IS NOT NULL
    GROUP BY service_name, tick
    HAVING 20 * count(*) FILTER (status_code <> 200) > count(*)
),
firings AS (
    SELECT service_name, min(tick) AS fired_at FROM signals GROUP BY service_name
    UNION ALL
    SELECT firings.service_name, min(tick)
    FROM firings
    JOIN signals
        ON signals.service_name = firings.service_name AND tick >= fired_at + INTERVAL 15 MINUTE
    GROUP BY firings.service_name
),
quiet AS (
    SELECT service_name, tick FROM (SELECT DISTINCT service_name FROM signals), ticks
    EXCEPT FROM signals
)
SELECT firings.service_name,
    max(fired_at) AS last_fired,
    max(tick) AS last_resolved,
    if(count(tick) = count(*), 'RESOLVED', 'FIRING') AS current_state,
    count(*) AS fire_count
FROM firings
ASOF LEFT JOIN quiet ON quiet.service_name = firings.service_name AND fired_at < tick
GROUP BY firings.service_name
