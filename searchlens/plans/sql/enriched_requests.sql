SELECT event_timestamp, service_name, user_name, query_text,
    sha256(concat(query_text, '|', user_name)) AS request_fingerprint,
    date_diff('second', date_trunc('second', event_timestamp), as_of) AS ingestion_lag_seconds,
    CASE WHEN regexp_full_match(query_text, 'NULL_QUERY| *') THEN 'EMPTY_QUERY'
        ELSE regexp_replace(query_text, '[ \t\n\v\f\r]+', ' ', 'g') END AS cleaned_query
FROM recent_filled
