SELECT row_number() OVER (
        ORDER BY response_time_ms DESC NULLS LAST, event_timestamp, service_name NULLS LAST,
            user_name NULLS LAST, query_text NULLS LAST
    ) AS rank_no,
    event_timestamp, service_name, user_name, query_text, response_time_ms AS latency_ms
FROM recent
WHERE event_timestamp >= as_of - INTERVAL 1 DAY
QUALIFY rank_no <= 25
