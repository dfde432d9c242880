WITH now AS (
    SELECT service_name, hour(event_timestamp)::INT AS hour_of_day, count(*) AS current_volume
    FROM recent
    WHERE event_timestamp >= as_of - INTERVAL 1 HOUR
    GROUP BY service_name, hour_of_day
),
earlier AS (
    SELECT service_name, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS volume
    FROM requests
    WHERE event_timestamp >= as_of - INTERVAL 30 DAY AND event_timestamp < as_of - INTERVAL 1 HOUR
    GROUP BY service_name, hour_start
)
SELECT now.service_name, hour_of_day, current_volume,
    avg(volume) AS avg_volume,
    stddev_samp(volume) AS stddev_volume,
    CASE WHEN coalesce(stddev_volume, 0) = 0 THEN 'INSUFFICIENT_DATA'
        WHEN round(abs(current_volume - avg_volume) / stddev_volume, 9) > 3 THEN 'ANOMALY'
        WHEN round(abs(current_volume - avg_volume) / stddev_volume, 9) > 2 THEN 'WARNING'
        ELSE 'NORMAL' END AS anomaly_status
FROM now
LEFT JOIN earlier ON earlier.service_name = now.service_name AND hour(hour_start) = hour_of_day
GROUP BY now.service_name, hour_of_day, current_volume
