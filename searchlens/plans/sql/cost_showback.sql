SELECT role_name AS team_identifier, date_trunc('month', usage_date)::DATE AS billing_month,
    sum(request_count)::BIGINT AS total_requests,
    sum(attributed_credits_actual::DECIMAL(38, 6))::DOUBLE AS total_credits,
    sum(attributed_cost_usd::DECIMAL(38, 4))::DOUBLE AS total_cost_usd
FROM ({{cost_by_user}})
GROUP BY role_name, billing_month
