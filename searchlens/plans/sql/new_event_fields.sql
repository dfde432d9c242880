WITH seen AS (
    SELECT unnest(json_keys(attributes)) AS new_field_name, event_timestamp, as_of
    FROM log_events
    WHERE is_request
)
SELECT new_field_name, 'attributes_json' AS source_column, as_of AS detected_at
FROM seen WHERE event_timestamp BETWEEN as_of - INTERVAL 1 DAY AND as_of
EXCEPT
SELECT new_field_name, 'attributes_json', as_of
FROM seen WHERE event_timestamp BETWEEN as_of - INTERVAL 8 DAY AND as_of - INTERVAL 1 DAY
