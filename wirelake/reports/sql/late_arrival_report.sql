WITH counts AS (
    SELECT query_locale, query_language,
        CAST(extracted_date - published_date AS INT) AS days_late, count(*) AS story_count
    FROM stories
    GROUP BY ALL
)
SELECT *,
    CASE WHEN days_late IS NOT NULL
        THEN sum(story_count) OVER (dated ORDER BY days_late) / sum(story_count) OVER dated
    END AS covered_share
FROM counts
WINDOW dated AS (PARTITION BY query_locale, query_language, days_late IS NULL)
