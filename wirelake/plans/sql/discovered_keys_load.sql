WITH declared AS (
    SELECT unnest([
        'uuid', 'title', 'description', 'keywords', 'snippet', 'url', 'image_url', 'language',
        'published_on', 'published_at', 'source', 'categories', 'relevance_score', 'locale'
    ]) AS column_name
),
sent AS (
    SELECT unnest(json_keys(record)) AS column_name, unnest(json_type(record, '$.*')) AS kind
    FROM landed_records
    WHERE origin_endpoint = 'top_stories'
),
kept AS (
    SELECT column_name, false AS is_discovered FROM declared
    UNION
    SELECT column_name, true FROM sent WHERE column_name NOT IN (FROM declared)
)
SELECT column_name, count(*) FILTER (kind <> 'NULL') AS filled_rows,
    (SELECT count(*) FROM landed_stories) - count(*) FILTER (kind <> 'NULL') AS null_rows,
    NOT is_discovered OR lower(column_name) NOT IN (FROM declared) AS has_column, is_discovered
FROM kept LEFT JOIN sent USING (column_name)
GROUP BY column_name, is_discovered
