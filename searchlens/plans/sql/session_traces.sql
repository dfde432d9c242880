SELECT session_id,
    count(*) AS request_count,
    count(DISTINCT request_id) AS distinct_request_ids,
    count(DISTINCT service_name) AS services_used,
    count(DISTINCT query_text) AS distinct_queries,
    min(event_timestamp) AS first_request,
    max(event_timestamp) AS last_request,
    count(*) FILTER (status_code <> 200) AS error_count,
    first(status_code ORDER BY event_timestamp DESC, status_code DESC) AS last_status
FROM recent_filled
WHERE session_id IS NOT NULL
GROUP BY session_id
