WITH counted AS (
    SELECT *, least(event_timestamp, arrived_at) AS happened,
        arrived_at < time_bucket(INTERVAL 5 MINUTE, happened) + INTERVAL 8 MINUTE AS on_time,
        if(on_time, happened, arrived_at) AS counted_at
    FROM requests
)
SELECT time_bucket(INTERVAL 5 MINUTE, counted_at) + INTERVAL 5 MINUTE AS window_end, service_name,
    count(*) FILTER (on_time) AS request_count,
    avg(response_time_ms) FILTER (on_time) AS avg_latency_ms,
    count(*) FILTER (on_time AND response_time_ms > 3000) AS slow_count,
    count(*) FILTER (on_time AND status_code <> 200) AS error_count,
    count(*) FILTER (NOT on_time) AS late_count
FROM counted
GROUP BY window_end, service_name
HAVING window_end <= (SELECT max(counted_at) FROM counted) - INTERVAL 3 MINUTE
