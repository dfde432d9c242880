SELECT date_trunc('minute', event_timestamp) AS minute_bucket, user_name, role_name, service_name,
    count(*) AS requests_per_minute,
    if(count(*) > 100, 'CRITICAL_ABUSE', 'HIGH_RATE') AS abuse_classification
FROM requests
GROUP BY minute_bucket, user_name, role_name, service_name
HAVING count(*) > 50
