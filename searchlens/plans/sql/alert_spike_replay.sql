WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 5 = 0),
readings AS (
    SELECT 'latency_spike' AS alert_name, tick AS evaluated_at,
        (count(*) FILTER (response_time_ms > 3000))::DOUBLE AS observed, count(*) AS request_count
    FROM ticks JOIN filled ON event_timestamp >= tick - INTERVAL 5 MINUTE AND event_timestamp < tick
    GROUP BY tick
    UNION ALL
    SELECT 'error_spike', tick, 100 * count(*) FILTER (status_code <> 200) / count(*), count(*)
    FROM ticks JOIN filled ON event_timestamp >= tick - INTERVAL 5 MINUTE AND event_timestamp < tick
    GROUP BY tick
    UNION ALL
    SELECT 'guarded_error_spike', tick, 100 * count(*) FILTER (status_code <> 200) / count(*),
        count(*)
    FROM ticks
    JOIN requests ON event_timestamp >= tick - INTERVAL 10 MINUTE AND event_timestamp < tick
    GROUP BY tick
    HAVING count(*) > 10
)
FROM readings WHERE observed > 5
