WITH answers AS (
    SELECT query_locale, query_language, extracted_at, response_id,
        outcome IN ('ok', 'empty') AS is_good, row_number() OVER in_order AS number,
        lead(extracted_at) OVER in_order AS next_at
    FROM responses
    WHERE origin_endpoint = 'top_stories'
    WINDOW in_order AS
        (PARTITION BY query_locale, query_language ORDER BY extracted_at, response_id)
),
failed AS (
    SELECT *,
        number - row_number() OVER (PARTITION BY query_locale, query_language ORDER BY number)
            AS run
    FROM answers
    WHERE NOT is_good
)
SELECT query_locale, query_language, first(response_id ORDER BY number) AS first_response_id,
    min(extracted_at) AS started_at, max(extracted_at) AS last_failure_at, count(*) AS failures,
    last(next_at ORDER BY number) AS recovered_at
FROM failed
GROUP BY query_locale, query_language, run
