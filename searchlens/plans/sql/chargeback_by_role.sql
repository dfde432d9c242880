WITH shares AS (
    SELECT role_name, service_name,
        date_trunc('week', event_timestamp)::DATE AS period,
        count(*) AS part,
        sum(count(*)) OVER (PARTITION BY service_name, period)::BIGINT AS whole
    FROM requests
    WHERE event_timestamp BETWEEN as_of - INTERVAL 3 MONTH AND as_of AND service_name IS NOT NULL
    GROUP BY role_name, service_name, period
),
bills AS (
    SELECT service_name, date_trunc('week', usage_date)::DATE AS period,
        (sum(credits) * 1000000000)::HUGEINT AS billionths
    FROM usage_daily, run
    WHERE usage_date BETWEEN as_of - INTERVAL 3 MONTH AND as_of
    GROUP BY service_name, period
),
charged AS (
    SELECT *, round((billionths * part // whole)::DECIMAL(28, 0) * 0.000000001, 6) AS credits
    FROM shares LEFT JOIN bills USING (service_name, period)
)
SELECT role_name, service_name, period AS usage_week,
    part AS weekly_requests,
    whole AS total_weekly_requests,
    round((100 * part / whole)::DECIMAL(38, 10), 2)::DOUBLE AS pct_of_weekly_traffic,
    coalesce(billionths / 1e9, 0) AS service_actual_weekly_credits,
    credits::DOUBLE AS attributed_credits_actual,
    round(credits * 3, 4)::DOUBLE AS attributed_cost_usd
FROM charged
