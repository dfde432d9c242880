WITH logged AS (
    SELECT event_timestamp::DATE AS metric_date, service_name, count(*) AS logged_requests,
        count(*) FILTER (status_code <> 200) AS logged_errors
    FROM requests
    GROUP BY metric_date, service_name
),
stored AS (
    SELECT metric_date, service_name, sum(total_requests)::BIGINT AS stored_requests,
        sum(error_count)::BIGINT AS stored_errors
    FROM rollup_archive
    GROUP BY metric_date, service_name
)
SELECT coalesce(logged.metric_date, stored.metric_date) AS metric_date,
    coalesce(logged.service_name, stored.service_name) AS service_name,
    logged_requests, stored_requests, logged_errors, stored_errors,
    CASE WHEN stored_requests IS NULL THEN 'NOT_STORED'
        WHEN logged_requests IS NULL THEN 'NOT_LOGGED'
        WHEN logged_requests = stored_requests AND logged_errors = stored_errors THEN 'MATCHED'
        ELSE 'DIFFERS' END AS drift_status
FROM logged
FULL JOIN stored ON logged.metric_date = stored.metric_date
    AND logged.service_name IS NOT DISTINCT FROM stored.service_name
WHERE coalesce(logged.metric_date, stored.metric_date)
    BETWEEN DATE '2025-10-29' AND DATE '2025-11-04'
