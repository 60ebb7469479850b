WITH states AS (
    SELECT 'before' AS state, * FROM first_archived
    UNION ALL
    SELECT 'after' AS state, * FROM first_of_all
),
per_record AS (
    SELECT published_date, is_landed, response_id, position,
        count(*) FILTER (state = 'before') AS rows_before,
        count(*) FILTER (state = 'after') AS rows_after
    FROM states s LEFT JOIN source_catalogue c ON s.source_domain = c.domain
    GROUP BY ALL
)
SELECT published_date, CAST(sum(rows_before) AS BIGINT) AS rows_before,
    CAST(sum(rows_after) AS BIGINT) AS rows_after, bool_or(rows_before <> rows_after) AS changed
FROM per_record
GROUP BY published_date
