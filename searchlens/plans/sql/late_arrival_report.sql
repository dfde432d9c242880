SELECT event_timestamp::DATE AS event_date, service_name,
    count(*) AS request_count,
    count(*) FILTER (arrived_at > event_timestamp + INTERVAL 180 SECOND) AS beyond_buffer,
    count(*) FILTER (arrived_at > event_timestamp::DATE + 1 + TIME '02:15:00') AS missed_nightly,
    max(epoch_us(arrived_at) - epoch_us(event_timestamp)) / 1e6 AS max_delay_sec
FROM requests
GROUP BY event_date, service_name
