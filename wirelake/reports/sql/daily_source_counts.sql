WITH counts AS (
    SELECT source_name, published_date, count(*) AS story_count
    FROM stories
    WHERE published_date IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    CAST(sum(story_count) OVER (
        PARTITION BY source_name ORDER BY published_date RANGE INTERVAL 6 DAYS PRECEDING
    ) AS BIGINT) AS count_7d,
    story_count / sum(story_count) OVER (PARTITION BY published_date) AS day_share
FROM counts
