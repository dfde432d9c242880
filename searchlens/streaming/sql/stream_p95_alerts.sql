WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 5 = 0)
SELECT tick AS evaluated_at, service_name,
    quantile_cont(response_time_ms, 0.95) AS p95_latency_ms, count(*) AS request_count
FROM ticks JOIN requests ON event_timestamp >= tick - INTERVAL 15 MINUTE AND event_timestamp < tick
GROUP BY tick, service_name
HAVING round(p95_latency_ms, 6) > 3000
