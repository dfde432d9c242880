SELECT query_text,
    count(*) AS total_requests,
    count(*) FILTER (result_limit = 0 OR status_code <> 200) AS zero_result_count,
    count(DISTINCT user_name) AS unique_users,
    round((100 * zero_result_count / total_requests)::DECIMAL(38, 10), 2)::DOUBLE
        AS zero_result_pct,
    avg(response_time_ms) AS avg_latency_ms,
    CASE WHEN zero_result_pct <= 20 THEN 'GOOD' WHEN zero_result_pct <= 50 THEN 'NEEDS_IMPROVEMENT'
        ELSE 'POOR' END AS quality_rating
FROM recent_filled
WHERE query_text <> 'NULL_QUERY'
GROUP BY query_text
