WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 2 = 0),
volumes AS (
    SELECT tick, user_name, count(*) AS volume
    FROM ticks JOIN requests ON event_timestamp >= tick - INTERVAL 1 HOUR AND event_timestamp < tick
    GROUP BY tick, user_name
)
SELECT tick AS evaluated_at,
    first(user_name ORDER BY volume DESC, user_name NULLS LAST) AS top_user,
    max(volume) AS top_requests,
    count(*) FILTER (volume > 10000) AS users_over_limit,
    users_over_limit > 0 AS fired
FROM volumes
GROUP BY tick
