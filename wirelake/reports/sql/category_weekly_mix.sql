WITH dated AS (
    SELECT CAST(date_trunc('week', published_date) AS DATE) AS week_start,
        count(*) OVER (PARTITION BY date_trunc('week', published_date)) AS week_total,
        CASE WHEN len(category_set) = 0 THEN [NULL] ELSE category_set END AS names
    FROM stories
    WHERE published_date IS NOT NULL
),
counts AS (
    SELECT week_start, week_total, category, count(*) AS story_count
    FROM (SELECT *, unnest(names) AS category FROM dated)
    GROUP BY ALL
)
SELECT c.week_start, c.category, c.story_count, c.story_count / c.week_total AS week_share,
    c.story_count - coalesce(p.story_count, 0) AS count_change
FROM counts c
LEFT JOIN counts p ON p.week_start = c.week_start - 7 AND p.category IS NOT DISTINCT FROM c.category
