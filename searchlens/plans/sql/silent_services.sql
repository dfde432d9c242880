WITH pauses AS (
    SELECT service_name, event_timestamp, as_of,
        date_diff(
            'hour',
            lag(event_timestamp) OVER (PARTITION BY service_name ORDER BY event_timestamp),
            event_timestamp
        ) - 1 AS empty_hours
    FROM requests
    WHERE service_name IS NOT NULL AND event_timestamp <= as_of
)
SELECT service_name,
    max(event_timestamp) AS last_request,
    greatest(date_diff('hour', last_request, as_of) - 1, 0) AS silent_hours,
    max(empty_hours) FILTER (empty_hours >= 0) AS longest_earlier_hours,
    coalesce(silent_hours > longest_earlier_hours, false) AS is_unusual
FROM pauses
GROUP BY service_name, as_of
