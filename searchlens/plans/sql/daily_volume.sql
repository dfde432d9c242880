SELECT event_timestamp::DATE AS day_bucket, count(*) AS requests
FROM recent
GROUP BY day_bucket
