WITH layers AS (
    SELECT 'bronze' AS layer, published_date FROM archived
    UNION ALL BY NAME
    SELECT 'kept' AS layer, published_date FROM first_archived
    UNION ALL BY NAME
    SELECT 'silver' AS layer, published_date, uuid, c.domain
    FROM first_archived s LEFT JOIN source_catalogue c ON s.source_domain = c.domain
)
SELECT published_date, count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'bronze') - count(*) FILTER (layer = 'kept') AS duplicates_removed,
    count(*) FILTER (layer = 'silver') - count(*) FILTER (layer = 'kept') AS fanout_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'silver' AND domain IS NULL) AS unmatched_rows,
    count(uuid) AS counted_rows
FROM layers
GROUP BY published_date
