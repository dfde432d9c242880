SELECT role_name, count(*) AS callers,
    sum(total_cost_usd::DECIMAL(38, 4))::DOUBLE AS total_cost_usd
FROM ({{top_spenders}})
WHERE role_name IS NOT NULL
GROUP BY role_name
