WITH shares AS (
    SELECT date_trunc('hour', event_timestamp) AS hour_bucket, service_name, user_name, role_name,
        count(*) AS request_count,
        sum(count(*)) OVER (PARTITION BY hour_bucket) AS whole
    FROM requests
    WHERE event_timestamp BETWEEN as_of - INTERVAL 1 MONTH AND as_of
    GROUP BY hour_bucket, service_name, user_name, role_name
),
metered AS (
    SELECT date_trunc('hour', start_time) AS hour_bucket,
        (sum(credits_used) * 1000000000)::HUGEINT AS billionths
    FROM metering, run
    WHERE warehouse_name = 'monitor_wh' AND start_time BETWEEN as_of - INTERVAL 1 MONTH AND as_of
    GROUP BY hour_bucket
)
SELECT hour_bucket, service_name, user_name, role_name, request_count,
    round((billionths * request_count // whole)::DECIMAL(28, 0) * 0.000000001, 6)::DOUBLE
        AS attributed_credits,
    round((billionths * request_count * 3 // whole)::DECIMAL(28, 0) * 0.000000001, 4)::DOUBLE
        AS attributed_cost_usd
FROM shares JOIN metered USING (hour_bucket)
