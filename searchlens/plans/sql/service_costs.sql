SELECT usage_date::DATE AS cost_date, database_name, schema_name, service_name, consumption_type,
    credits::DOUBLE AS actual_credits,
    model_name AS embedding_model,
    CASE WHEN regexp_full_match(tokens, number_pattern) THEN TRY_CAST(tokens AS BIGINT) END
        AS token_count
FROM usage_daily, run, number_format
WHERE usage_date BETWEEN as_of - INTERVAL 1 YEAR AND as_of
