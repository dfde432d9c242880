WITH days AS (SELECT DISTINCT tick::DATE AS metric_date FROM minutes)
SELECT metric_date,
    first(credit_per_req ORDER BY effective_from DESC, credit_per_req DESC) AS credit_per_req,
    count(*) AS prices_in_force,
    any_value(request_count) AS request_count,
    any_value(request_count) * (max(credit_per_req) - min(credit_per_req)) AS credits_at_stake
FROM (
    SELECT metric_date, count(event_timestamp) AS request_count
    FROM days LEFT JOIN requests ON event_timestamp::DATE = metric_date
    GROUP BY metric_date
)
JOIN pricing ON metric_date BETWEEN effective_from AND coalesce(effective_to, metric_date)
WHERE service_type = 'SEARCH'
GROUP BY metric_date
HAVING prices_in_force > 1
