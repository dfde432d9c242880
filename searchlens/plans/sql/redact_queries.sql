SELECT event_timestamp, service_name, user_name,
    CASE WHEN regexp_matches(query_text, ssn) THEN '***SSN_DETECTED***'
        WHEN regexp_matches(query_text, card) THEN '***CC_DETECTED***'
        WHEN regexp_matches(translate(query_text, capitals, lower(capitals)), credential)
            THEN '***CREDENTIAL_DETECTED***'
        ELSE regexp_replace(query_text, email, '***EMAIL***', 'g') END AS redacted_query
FROM requests, patterns
