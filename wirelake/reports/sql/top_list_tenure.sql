WITH listed AS (
    SELECT *,
        extracted_date - CAST(dense_rank() OVER (
            PARTITION BY uuid, query_locale, query_language ORDER BY extracted_date
        ) AS INT) AS spell
    FROM (SELECT DISTINCT * FROM archived WHERE uuid IS NOT NULL)
)
SELECT uuid, query_locale, query_language, min(extracted_date) AS first_date,
    max(extracted_date) AS last_date, count(*) AS deliveries,
    min(position) FILTER (page = 1) AS best_position
FROM listed
GROUP BY uuid, query_locale, query_language, spell
