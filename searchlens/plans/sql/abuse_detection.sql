WITH rates AS (
    SELECT user_name, role_name, service_name, count(*) AS rpm
    FROM recent
    WHERE event_timestamp >= as_of - INTERVAL 1 HOUR
    GROUP BY user_name, role_name, service_name, date_trunc('minute', event_timestamp)
)
SELECT user_name, role_name, service_name,
    max(rpm) AS peak_rpm,
    avg(rpm) AS avg_rpm,
    count(*) AS active_minutes,
    sum(rpm)::BIGINT AS total_requests_1h,
    CASE WHEN peak_rpm <= 50 THEN 'NORMAL' WHEN peak_rpm <= 100 THEN 'HIGH_RATE'
        ELSE 'CRITICAL_ABUSE' END AS abuse_classification,
    CASE abuse_classification
        WHEN 'NORMAL' THEN 'NO ACTION REQUIRED'
        WHEN 'HIGH_RATE' THEN 'REDUCE WAREHOUSE SIZE / APPLY RESOURCE MONITOR'
        ELSE 'REVOKE ROLE / SUSPEND USER IMMEDIATELY' END AS recommended_action
FROM rates
GROUP BY user_name, role_name, service_name
