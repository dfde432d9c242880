SELECT row_number() OVER (ORDER BY count(*) DESC, query_text NULLS LAST) AS rank_no,
    query_text, count(*) AS frequency, avg(response_time_ms) AS avg_latency_ms
FROM recent
WHERE event_timestamp >= as_of - INTERVAL 1 DAY
GROUP BY query_text
QUALIFY rank_no <= 20
