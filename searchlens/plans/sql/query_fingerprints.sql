WITH shaped AS (
    SELECT event_timestamp, service_name, user_name, query_text,
        -- This upper() maps letter to letter, so the letters that grow are spelled out first.
        query_text
            .regexp_replace('"[^"]*"', '<STRING>', 'g')
            .regexp_replace('''[^'']*''', '<STRING>', 'g')
            .regexp_replace('\d+', '<NUM>', 'g')
            .regexp_replace('[ \t\n\v\f\r]+', ' ', 'g')
            .replace('ß', 'SS').replace('ﬁ', 'FI').replace('ﬂ', 'FL').replace('ﬀ', 'FF')
            .upper() AS query_fingerprint
    FROM recent_filled
)
SELECT *, count(*) OVER (PARTITION BY query_fingerprint) AS fingerprint_frequency
FROM shaped
