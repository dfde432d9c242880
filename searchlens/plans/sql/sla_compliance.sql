WITH measured AS (
    SELECT service_name,
        round(quantile_cont(response_time_ms, 0.95)::DECIMAL(38, 10), 2)::DOUBLE AS p95,
        round(quantile_cont(response_time_ms, 0.99)::DECIMAL(38, 10), 2)::DOUBLE AS p99,
        round(avg(100 * (status_code <> 200)::INT)::DECIMAL(38, 10), 2)::DOUBLE AS error_rate
    FROM recent_filled
    WHERE event_timestamp >= as_of - INTERVAL 1 HOUR
    GROUP BY service_name
)
SELECT slas.service_name, sla_metric, threshold_value, severity,
    CASE sla_metric WHEN 'p95_latency_ms' THEN p95 WHEN 'p99_latency_ms' THEN p99
        WHEN 'error_rate_pct' THEN error_rate END AS current_value,
    if(current_value > threshold_value, 'BREACHED', 'COMPLIANT') AS sla_status
FROM slas LEFT JOIN measured USING (service_name)
