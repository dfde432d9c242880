WITH months AS (
    SELECT date_trunc('month', metric_date)::DATE AS month_start, service_name,
        sum(total_requests)::BIGINT AS monthly_requests,
        sum(error_count)::BIGINT AS monthly_errors,
        count(DISTINCT user_name) AS unique_users,
        sum(avg_latency_ms * total_requests)
            / nullif(sum(total_requests) FILTER (avg_latency_ms IS NOT NULL), 0) AS avg_latency_ms
    FROM rollup_archive
    GROUP BY month_start, service_name
)
SELECT months.*, earlier.monthly_requests AS prior_year_requests,
    100 * (months.monthly_requests - prior_year_requests) / nullif(prior_year_requests, 0)
        AS yoy_growth_pct
FROM months
LEFT JOIN months AS earlier
    ON earlier.service_name IS NOT DISTINCT FROM months.service_name
    AND earlier.month_start = months.month_start - INTERVAL 1 YEAR
