SELECT event_timestamp::DATE AS event_date, raw_events.*, as_of AS loaded_at
FROM raw_events, run
WHERE arrived_at <= as_of AND event_date >= as_of::DATE - 90
