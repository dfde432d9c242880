SELECT start_time, end_time, service_name, database_name, schema_name,
    credits::DOUBLE AS serving_credits,
    round(credits * 3, 4)::DOUBLE AS serving_cost_usd,
    service_id
FROM serving_hourly, run
WHERE start_time BETWEEN as_of - INTERVAL 1 MONTH AND as_of
