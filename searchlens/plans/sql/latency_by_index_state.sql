WITH polls AS (
    SELECT service_name, check_timestamp, max(indexing_state) AS indexing_state
    FROM freshness_log
    GROUP BY service_name, check_timestamp
)
SELECT recent.service_name, indexing_state,
    count(*) AS request_count,
    avg(response_time_ms) AS avg_latency_ms,
    quantile_cont(response_time_ms, 0.95) AS p95_latency_ms,
    count(*) FILTER (status_code <> 200) AS error_count
FROM recent
ASOF LEFT JOIN polls
    ON recent.service_name = polls.service_name AND event_timestamp >= check_timestamp
GROUP BY recent.service_name, indexing_state
