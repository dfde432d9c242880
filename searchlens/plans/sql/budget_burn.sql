WITH running AS (
    SELECT DISTINCT warehouse_name, start_time, date_trunc('month', start_time) AS month_start,
        sum(credits_used) OVER (PARTITION BY warehouse_name, month_start ORDER BY start_time)
            AS spent
    FROM metering, run
    WHERE start_time <= as_of
)
SELECT warehouse_name, start_time,
    spent::DOUBLE AS month_to_date_credits,
    (spent * 2)::DOUBLE AS pct_of_quota,
    CASE WHEN max(spent) OVER so_far >= 50 THEN 'SUSPEND'
        WHEN max(spent) OVER so_far >= 40 THEN 'NOTIFY' ELSE 'OK' END AS budget_level
FROM running
WINDOW so_far AS (PARTITION BY warehouse_name, month_start ORDER BY start_time)
