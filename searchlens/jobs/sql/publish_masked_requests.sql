WITH texts AS (
    SELECT *,
    CASE WHEN regexp_matches(query_text, ssn) THEN '***SSN_DETECTED***'
        WHEN regexp_matches(query_text, card) THEN '***CC_DETECTED***'
        WHEN regexp_matches(translate(query_text, capitals, lower(capitals)), credential)
            THEN '***CREDENTIAL_DETECTED***'
        ELSE regexp_replace(query_text, email, '***EMAIL***', 'g') END AS redacted
    FROM recent_filled, patterns
)
SELECT audience, event_timestamp, service_name, user_name, role_name,
    CASE audience WHEN 'admin' THEN query_text
        WHEN 'readonly' THEN redacted[1:10] || '***REDACTED***'
        ELSE '***MASKED***' END AS query_text
FROM texts, (VALUES ('admin'), ('readonly'), ('other')) AS audiences(audience)
