WITH entries AS (
    SELECT service_name, event_timestamp::DATE AS cost_date, 1 AS request FROM requests
    UNION ALL BY NAME
    SELECT service_name, usage_date::DATE AS cost_date, credits AS billed,
        CASE WHEN consumption_type = 'SERVING' THEN credits END AS daily
    FROM usage_daily
    UNION ALL BY NAME
    SELECT service_name, start_time::DATE AS cost_date, credits AS hourly FROM serving_hourly
)
SELECT service_name, cost_date,
    count(request) AS request_count,
    sum(billed)::DOUBLE AS billed_credits,
    sum(daily)::DOUBLE AS daily_serving_credits,
    sum(hourly)::DOUBLE AS hourly_serving_credits,
    (coalesce(sum(daily), 0) - coalesce(sum(hourly), 0))::DOUBLE AS serving_gap,
    CASE WHEN request_count = 0 THEN coalesce(billed_credits, 0) ELSE 0 END AS unallocated_credits,
    CASE WHEN billed_credits IS NULL THEN 'UNBILLED' WHEN serving_gap <> 0 THEN 'MISMATCH'
        ELSE 'MATCHED' END AS recon_status
FROM entries
WHERE service_name IS NOT NULL AND cost_date BETWEEN DATE '2025-10-05' AND DATE '2025-11-04'
GROUP BY service_name, cost_date
