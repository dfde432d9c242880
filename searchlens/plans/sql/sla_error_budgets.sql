WITH targets AS (
    SELECT service_name, min(threshold_value) AS target_pct
    FROM slas
    WHERE sla_metric = 'error_rate_pct' AND threshold_value IS NOT NULL
    GROUP BY service_name
),
month AS (
    SELECT *, status_code <> 200 AS failed, event_timestamp >= as_of - INTERVAL 1 DAY AS is_latest
    FROM filled
    WHERE event_timestamp BETWEEN as_of - INTERVAL 1 MONTH AND as_of
)
SELECT service_name, target_pct,
    count(*) AS request_count,
    count(*) FILTER (failed) AS error_count,
    request_count * target_pct / 100 AS allowed_errors,
    100 * error_count / nullif(allowed_errors, 0) AS budget_used_pct,
    100 * avg(failed::INT) FILTER (is_latest) / nullif(target_pct, 0) AS burn_rate,
    CASE WHEN error_count > allowed_errors THEN 'EXHAUSTED'
        WHEN count(*) FILTER (failed AND is_latest) > count(*) FILTER (is_latest) * target_pct / 100
            THEN 'BURNING'
        ELSE 'WITHIN_BUDGET' END AS budget_status
FROM month JOIN targets USING (service_name)
GROUP BY service_name, target_pct
