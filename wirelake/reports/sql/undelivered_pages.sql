SELECT query_locale, query_language, extracted_at, page, count(*) AS attempts,
    last(http_status ORDER BY response_id) AS last_status,
    last(outcome ORDER BY response_id) AS last_outcome
FROM responses
WHERE origin_endpoint = 'top_stories'
GROUP BY ALL
HAVING bool_and(outcome NOT IN ('ok', 'empty'))
