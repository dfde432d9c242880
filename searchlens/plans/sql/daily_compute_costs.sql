WITH rate AS (
    SELECT credit_per_req * 1000
    FROM pricing
    WHERE service_type = 'WAREHOUSE_CREDIT_RATE' AND effective_to IS NULL
    ORDER BY effective_from DESC NULLS LAST, credit_per_req DESC NULLS LAST
    LIMIT 1
)
SELECT start_time::DATE AS usage_date, warehouse_name,
    sum(credits_used)::DOUBLE AS total_credits,
    sum(credits_used)::DOUBLE * coalesce((FROM rate), 3) AS estimated_cost_usd
FROM metering, run
WHERE warehouse_name = 'monitor_wh' AND start_time BETWEEN as_of - INTERVAL 1 MONTH AND as_of
GROUP BY usage_date, warehouse_name
