WITH filled AS (
    SELECT 'stored' AS origin, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM story_archive) ON *)
    UNION ALL
    SELECT 'added' AS origin, * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM partner_stories) ON *)
)
SELECT name AS column_name, CASE WHEN count(*) = 2 THEN 'both' ELSE min(origin) END AS origin,
    CAST(sum(value) AS BIGINT) AS filled_rows,
    (SELECT count(*) FROM story_archive) + (SELECT count(*) FROM partner_stories)
        - CAST(sum(value) AS BIGINT) AS null_rows
FROM filled
GROUP BY name
