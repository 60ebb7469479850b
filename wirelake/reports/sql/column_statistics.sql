WITH as_text AS (
    SELECT CAST(COLUMNS(*) AS VARCHAR)
    FROM (
        SELECT * REPLACE (
            to_json(categories) AS categories,
            strftime(timezone('UTC', extracted_at), '%Y-%m-%d %H:%M:%S.%f') AS extracted_at
        )
        FROM story_archive
    )
),
cells AS (
    SELECT *, column_name IN ('relevance_score', 'response_id', 'page', 'position') AS is_number,
        CASE WHEN NOT is_number AND column_name <> 'categories' THEN cell END AS text,
        CASE WHEN is_number AND cell NOT LIKE '%nan' THEN CAST(cell AS DOUBLE) END AS number
    FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(is_number) AS row_count, count(is_number) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count, min(text) AS min_text, max(text) AS max_text,
    min(number) AS min_number, max(number) AS max_number
FROM (SELECT column_name FROM (DESCRIBE story_archive)) LEFT JOIN cells USING (column_name)
GROUP BY ALL
