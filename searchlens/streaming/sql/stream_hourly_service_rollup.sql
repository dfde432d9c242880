SELECT date_trunc('hour', event_timestamp) AS hour_bucket, service_name,
    count(*) AS request_count,
    avg(response_time_ms) AS avg_latency_ms,
    count(*) FILTER (status_code <> 200) AS error_count
FROM requests
GROUP BY hour_bucket, service_name
