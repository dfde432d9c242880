SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS arrival_start,
    count(*) AS new_event_count,
    count(*) FILTER (response_time_ms > 3000) AS high_latency_count,
    count(*) FILTER (status_code <> 200) AS error_count,
    round((100 * error_count / new_event_count)::DECIMAL(38, 10), 2)::DOUBLE AS error_rate_pct
FROM requests
GROUP BY arrival_start
