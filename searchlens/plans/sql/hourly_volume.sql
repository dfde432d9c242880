SELECT date_trunc('hour', event_timestamp) AS hour_bucket, service_name, count(*) AS requests
FROM recent
GROUP BY hour_bucket, service_name
