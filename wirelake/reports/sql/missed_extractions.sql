WITH expected AS (
    SELECT *, DATE '2025-04-07' + CAST(unnest(range(7)) AS INT) AS missed_date FROM feed_editions
)
SELECT edition, missed_date, count(response_id) AS request_count,
    CASE
        WHEN count(response_id) = 0 THEN 'not_requested'
        WHEN bool_or(outcome = 'empty') THEN 'empty'
        ELSE 'failed'
    END AS reason
FROM expected
LEFT JOIN (SELECT *, CAST(extracted_at AS DATE) AS missed_date FROM responses)
    USING (query_locale, query_language, missed_date)
GROUP BY edition, missed_date
HAVING count(*) FILTER (outcome = 'ok') = 0
