WITH stored AS (
    SELECT extracted_date, count(*) AS rows_in,
        count(*) - count(DISTINCT (response_id, position)) AS identical_copies
    FROM archived
    GROUP BY ALL
),
kept AS (SELECT extracted_date, count(*) AS stories FROM first_archived GROUP BY ALL)
SELECT extracted_date, rows_in, coalesce(stories, 0) AS rows_kept,
    rows_in - rows_kept AS duplicates_removed, identical_copies
FROM stored LEFT JOIN kept USING (extracted_date)
