WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 30 = 0),
halves AS (
    SELECT time_bucket(INTERVAL 30 MINUTE, event_timestamp) AS half, count(*) AS volume
    FROM requests
    GROUP BY half
),
hours AS (
    SELECT tick, sum(volume) AS volume
    FROM ticks
    JOIN halves ON dayofweek(half) = dayofweek(tick) AND hour(half) = hour(tick)
        AND half >= tick - INTERVAL 28 DAY AND half < tick - INTERVAL 1 DAY
    GROUP BY tick, half::DATE
),
usual AS (
    SELECT tick, count(volume) AS baseline_hours,
        (avg(volume) + 3 * coalesce(stddev_samp(volume), 0))::DECIMAL(38, 9)::BIGINT
            AS spike_threshold
    FROM ticks LEFT JOIN hours USING (tick)
    GROUP BY tick
),
counted AS (
    SELECT tick AS evaluated_at,
    (SELECT coalesce(sum(volume), 0) FROM halves
        WHERE half >= tick - INTERVAL 1 HOUR AND half < tick)::BIGINT AS current_requests,
    baseline_hours, spike_threshold
    FROM usual
)
SELECT *, coalesce(current_requests > spike_threshold, false) AS fired FROM counted
