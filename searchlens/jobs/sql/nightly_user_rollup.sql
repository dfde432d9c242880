FROM rollup_archive WHERE metric_date <> DATE '2025-11-04'
UNION ALL
SELECT DATE '2025-11-04', service_name, user_name, role_name,
    count(*),
    round(avg(response_time_ms)::DECIMAL(38, 10), 2)::DOUBLE,
    round(quantile_cont(response_time_ms, 0.5)::DECIMAL(38, 10), 2)::DOUBLE,
    round(quantile_cont(response_time_ms, 0.95)::DECIMAL(38, 10), 2)::DOUBLE,
    round(quantile_cont(response_time_ms, 0.99)::DECIMAL(38, 10), 2)::DOUBLE,
    max(response_time_ms)::DOUBLE,
    count(*) FILTER (status_code <> 200),
    round(avg(100 * ((status_code <> 200) IS TRUE)::INT)::DECIMAL(38, 10), 2)::DOUBLE,
    count(DISTINCT query_text),
    as_of
FROM requests
WHERE event_timestamp::DATE = DATE '2025-11-04'
GROUP BY service_name, user_name, role_name, as_of
