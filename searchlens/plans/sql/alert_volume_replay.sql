WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 30 = 0),
halves AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, event_timestamp) AS half, count(*) AS volume
    FROM requests
    GROUP BY half
),
counted AS (
    SELECT tick AS evaluated_at,
    (SELECT coalesce(sum(volume), 0) FROM halves
        WHERE half >= tick - INTERVAL 1 HOUR AND half < tick)::BIGINT AS current_requests,
    (SELECT coalesce(sum(volume), 0) FROM halves
        WHERE half >= tick - INTERVAL 7 DAY AND half < tick - INTERVAL 1 DAY)::BIGINT
        AS baseline_requests
    FROM ticks
)
SELECT *, 3 * baseline_requests / 24 AS ratio_threshold,
    current_requests > ratio_threshold AS ratio_fired,
    current_requests > 10000 AS cap_fired
FROM counted
