SELECT user_name, query_text,
    count(*) AS repeat_count,
    min(event_timestamp) AS first_attempt,
    max(event_timestamp) AS last_attempt,
    date_diff('second', date_trunc('second', first_attempt), date_trunc('second', last_attempt))
        AS session_duration_sec,
    CASE WHEN repeat_count < 3 THEN 'NORMAL'
        WHEN repeat_count < 5 OR session_duration_sec >= 300 THEN 'MODERATE_FRUSTRATION'
        ELSE 'HIGH_FRUSTRATION' END AS frustration_level
FROM recent_filled
WHERE event_timestamp >= as_of - INTERVAL 1 DAY
GROUP BY user_name, query_text
HAVING count(*) >= 2
