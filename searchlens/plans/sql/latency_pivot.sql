WITH cells AS (
    FROM ({{latency_analysis}}) ORDER BY hour_bucket DESC, service_name NULLS LAST LIMIT 168
)
SELECT hour_bucket,
    map(list(service_name ORDER BY service_name), list(p95_ms ORDER BY service_name))
        AS p95_by_service
FROM cells
WHERE service_name IS NOT NULL
GROUP BY hour_bucket
