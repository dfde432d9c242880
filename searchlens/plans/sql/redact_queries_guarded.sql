WITH texts AS (
    SELECT *, translate(query_text, capitals, lower(capitals)) AS lowered FROM requests, patterns
)
SELECT event_timestamp, service_name, user_name,
    CASE
        WHEN regexp_matches(query_text, '(^|\D)' || ssn || '(\D|$)')
            THEN regexp_replace(query_text, ssn, '***SSN***', 'g')
        WHEN regexp_matches(query_text, '(^|\D)' || card || '(\D|$)') AND NOT regexp_matches(
            lowered, 'version|timestamp|datetime|order' || any_in_line || '?number|id|code'
        ) THEN regexp_replace(query_text, card, '***CC***', 'g')
        WHEN len(list_filter(
            regexp_extract_all(query_text, email),
            lambda address: regexp_matches(address, '[A-Za-z0-9].*@')
        )) > 0 AND NOT regexp_matches(lowered, '(example|test|sample|placeholder)\.com')
            THEN regexp_replace(query_text, email, '***EMAIL***', 'g')
        WHEN regexp_matches(lowered, credential || '|api' || any_in_line || 'key')
            THEN '***CREDENTIAL_DETECTED***'
        ELSE query_text
    END AS redacted_query
FROM texts
