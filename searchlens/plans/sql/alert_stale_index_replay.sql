WITH ticks AS (SELECT tick FROM minutes WHERE minute_no % 10 = 0),
polls AS (
    SELECT service_name, check_timestamp, max(indexing_state) AS indexing_state
    FROM freshness_log
    GROUP BY service_name, check_timestamp
),
spans AS (
    SELECT *, lead(check_timestamp, 1, TIMESTAMP 'infinity')
        OVER (PARTITION BY service_name ORDER BY check_timestamp) AS next_poll
    FROM polls
)
SELECT tick AS evaluated_at, service_name, indexing_state, check_timestamp
FROM ticks JOIN spans ON tick >= check_timestamp AND tick < next_poll
WHERE indexing_state <> 'ACTIVE'
