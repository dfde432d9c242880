SELECT event_timestamp, service_name, user_name, role_name, query_text, status_code
FROM recent_filled
WHERE status_code <> 200
