SELECT event_timestamp, service_name, user_name, role_name, query_text, response_time_ms,
    result_limit
FROM recent_filled
WHERE response_time_ms > 2000
