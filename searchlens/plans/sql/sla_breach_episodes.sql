WITH measured AS (
    SELECT service_name, date_trunc('hour', event_timestamp) AS hour_start, count(*) AS volume,
        round(quantile_cont(response_time_ms, 0.95)::DECIMAL(38, 10), 2)::DOUBLE AS p95,
        round(quantile_cont(response_time_ms, 0.99)::DECIMAL(38, 10), 2)::DOUBLE AS p99,
        round(avg(100 * (status_code <> 200)::INT)::DECIMAL(38, 10), 2)::DOUBLE AS error_rate
    FROM filled
    WHERE event_timestamp < as_of
    GROUP BY service_name, hour_start
),
breached AS (
    SELECT *, CASE sla_metric WHEN 'p95_latency_ms' THEN p95 WHEN 'p99_latency_ms' THEN p99
        WHEN 'error_rate_pct' THEN error_rate END AS hour_value
    FROM (SELECT DISTINCT service_name, sla_metric, threshold_value FROM slas)
    JOIN measured USING (service_name)
    WHERE hour_value > threshold_value
),
opened AS (
    SELECT *, lag(hour_start) OVER target IS DISTINCT FROM hour_start - INTERVAL 1 HOUR AS opens
    FROM breached
    WINDOW target AS (PARTITION BY service_name, sla_metric, threshold_value ORDER BY hour_start)
),
numbered AS (
    SELECT *, max(hour_start) FILTER (opens) OVER target AS episode_start
    FROM opened
    WINDOW target AS (PARTITION BY service_name, sla_metric, threshold_value ORDER BY hour_start)
)
SELECT service_name, sla_metric, threshold_value, episode_start,
    max(hour_start) + INTERVAL 1 HOUR AS episode_end,
    count(*) AS breached_hours,
    max(hour_value) AS worst_value,
    sum(volume)::BIGINT AS request_count
FROM numbered
GROUP BY service_name, sla_metric, threshold_value, episode_start
