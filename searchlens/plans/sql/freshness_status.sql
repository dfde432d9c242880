SELECT service_name, check_timestamp, target_lag, indexing_state,
    if(indexing_state <> 'ACTIVE', 'STALE', 'FRESH') AS freshness_status
FROM freshness_log, run
WHERE check_timestamp <= as_of
QUALIFY 1 = row_number() OVER (
    PARTITION BY service_name
    ORDER BY check_timestamp DESC, indexing_state DESC NULLS LAST, target_lag DESC NULLS LAST
)
