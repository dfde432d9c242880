SELECT event_timestamp::DATE AS event_date, raw_events.*,
    CASE WHEN arrived_at <= as_of - INTERVAL 1 DAY THEN as_of - INTERVAL 1 DAY
        WHEN arrived_at <= as_of THEN as_of
        ELSE TIMESTAMP '2026-01-01' END AS loaded_at
FROM raw_events, run
WHERE arrived_at <= TIMESTAMP '2026-01-01' AND event_date >= DATE '2026-01-01' - 90
