WITH weeks AS (
    SELECT date_trunc('week', event_timestamp)::DATE AS week_start,
        count(*) AS weekly_requests,
        count(DISTINCT user_name) AS weekly_active_users,
        count(DISTINCT service_name) AS services_used,
        lag(count(*)) OVER (ORDER BY week_start) AS prev_week_requests
    FROM requests
    WHERE event_timestamp BETWEEN as_of - INTERVAL 3 MONTH AND as_of
    GROUP BY week_start
)
SELECT *,
    round((100 * weekly_requests / prev_week_requests - 100)::DECIMAL(38, 10), 2)::DOUBLE
        AS wow_growth_pct
FROM weeks
