WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 15 = 0)
SELECT tick AS evaluated_at, event_timestamp AS last_request,
    row_number() OVER (ORDER BY tick) AS fire_count
FROM ticks ASOF LEFT JOIN requests ON tick > event_timestamp
WHERE event_timestamp IS NULL OR event_timestamp < tick - INTERVAL 30 MINUTE
