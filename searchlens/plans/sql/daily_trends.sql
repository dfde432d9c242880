SELECT service_name, event_timestamp::DATE AS day_bucket,
    count(*) AS daily_requests,
    count(DISTINCT user_name) AS unique_users,
    avg(response_time_ms) AS avg_latency_ms,
    count(*) FILTER (status_code <> 200) AS daily_errors
FROM recent_filled
GROUP BY service_name, day_bucket
