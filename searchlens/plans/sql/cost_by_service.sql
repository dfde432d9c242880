WITH traffic AS (
    SELECT service_name, date_trunc('month', event_timestamp)::DATE AS usage_month,
        count(*) AS monthly_requests, count(DISTINCT user_name) AS unique_users
    FROM requests
    WHERE event_timestamp BETWEEN as_of - INTERVAL 1 YEAR AND as_of
    GROUP BY service_name, usage_month
),
bills AS (
    SELECT service_name, date_trunc('month', usage_date)::DATE AS usage_month,
        sum(credits) FILTER (consumption_type = 'SERVING') AS serving,
        sum(credits) FILTER (consumption_type = 'EMBED_TEXT_TOKENS') AS embedding,
        sum(credits) FILTER (consumption_type = 'BATCH') AS batch,
        sum(credits) AS total,
        sum(TRY_CAST(tokens AS BIGINT)) FILTER (regexp_full_match(tokens, number_pattern))
            AS token_total
    FROM usage_daily, run, number_format
    WHERE usage_date BETWEEN as_of - INTERVAL 1 YEAR AND as_of
    GROUP BY service_name, usage_month
)
SELECT service_name, usage_month, monthly_requests, unique_users,
    coalesce(serving, 0)::DOUBLE AS serving_credits,
    coalesce(embedding, 0)::DOUBLE AS embedding_credits,
    coalesce(batch, 0)::DOUBLE AS batch_credits,
    coalesce(total, 0)::DOUBLE AS total_actual_credits,
    round(coalesce(total, 0) * 3, 2)::DOUBLE AS total_cost_usd,
    token_total::BIGINT AS total_tokens_consumed,
    round(
        ((coalesce(total, 0) * 1000000000)::HUGEINT // monthly_requests)::DECIMAL(28, 0)
            * 0.000000001,
        8
    )::DOUBLE AS actual_credit_per_request,
    usage_month = (SELECT date_trunc('month', as_of) FROM run) AS is_current_month
FROM traffic FULL JOIN bills USING (service_name, usage_month)
