WITH counts AS (
    SELECT story_date, keyword, count(DISTINCT uuid) AS story_count
    FROM (
        SELECT uuid, extracted_date AS story_date,
            lower(trim(unnest(string_split(keywords, ',')), ' ')) AS keyword
        FROM stories
    )
    WHERE keyword <> ''
    GROUP BY ALL
),
scored AS (
    SELECT c.story_date, c.keyword, c.story_count,
        CAST(coalesce(sum(p.story_count), 0) AS BIGINT) AS prior_count,
        7 * c.story_count / (prior_count + 7) AS lift
    FROM counts c
    LEFT JOIN counts p ON p.keyword = c.keyword AND c.story_date - p.story_date BETWEEN 1 AND 7
    WHERE c.story_count >= 2
    GROUP BY c.story_date, c.keyword, c.story_count
)
SELECT story_date,
    CAST(row_number() OVER (PARTITION BY story_date ORDER BY lift DESC, keyword) AS INT)
        AS trend_rank,
    keyword, story_count, prior_count, lift
FROM scored
QUALIFY trend_rank <= 10
