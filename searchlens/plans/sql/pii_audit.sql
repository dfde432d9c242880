SELECT event_timestamp, user_name, service_name,
    CASE WHEN regexp_matches(query_text, ssn) THEN 'SSN'
        WHEN regexp_matches(query_text, card) THEN 'CREDIT_CARD'
        WHEN regexp_matches(translate(query_text, capitals, lower(capitals)), credential)
            THEN 'CREDENTIAL'
        WHEN regexp_matches(query_text, email) THEN 'EMAIL' END AS detected_pii_type,
    '***REDACTED***' AS redacted_query
FROM recent, patterns
WHERE detected_pii_type IS NOT NULL
