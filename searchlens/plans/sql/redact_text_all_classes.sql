SELECT doc_id,
    CASE WHEN regexp_matches(
        translate(text, capitals, lower(capitals)), credential || '|api' || any_in_line || 'key'
    ) THEN '***CREDENTIAL_DETECTED***'
    ELSE text
        .regexp_replace(ssn, '***SSN***', 'g')
        .regexp_replace(card, '***CC***', 'g')
        .regexp_replace(email, '***EMAIL***', 'g')
    END AS redacted_text
FROM documents, patterns
