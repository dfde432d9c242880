WITH hours AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_start, count(*) AS volume
    FROM requests
    WHERE event_timestamp >= as_of - INTERVAL 28 DAY AND event_timestamp < as_of - INTERVAL 1 DAY
    GROUP BY hour_start
)
SELECT dayofweek(hour_start)::INT AS dow, hour(hour_start)::INT AS hr,
    avg(volume)::DECIMAL(38, 9)::BIGINT AS avg_requests,
    stddev_samp(volume)::DECIMAL(38, 9)::BIGINT AS stddev_requests,
    (avg(volume) + 3 * coalesce(stddev_samp(volume), 0))::DECIMAL(38, 9)::BIGINT AS spike_threshold
FROM hours
GROUP BY dow, hr
