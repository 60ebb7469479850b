WITH activity AS (
    SELECT domain, count(uuid) AS story_count, max(extracted_date) AS last_story_date
    FROM (SELECT DISTINCT domain FROM source_catalogue WHERE domain IS NOT NULL)
    LEFT JOIN stories ON domain = source_domain
    GROUP BY ALL
)
SELECT * FROM (
    SELECT *,
        CAST((SELECT max(extracted_date) FROM archived) - last_story_date AS INT) AS days_silent
    FROM activity
)
WHERE story_count = 0 OR days_silent >= 14
