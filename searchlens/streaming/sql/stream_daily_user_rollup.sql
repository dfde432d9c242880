SELECT event_timestamp::DATE AS day_bucket, service_name, user_name,
    count(*) AS request_count,
    avg(response_time_ms) AS avg_latency_ms,
    max(response_time_ms) AS max_latency_ms,
    count(*) FILTER (status_code <> 200) AS error_count
FROM requests
GROUP BY day_bucket, service_name, user_name
