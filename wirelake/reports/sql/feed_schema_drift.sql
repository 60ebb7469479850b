WITH fields AS (
    SELECT extracted_at, unnest(json_keys(record)) AS field_name,
        unnest(json_type(record, '$.*')) AS kind
    FROM landed_records
    WHERE origin_endpoint = 'top_stories'
),
seen AS (
    SELECT field_name,
        CASE
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind)
        END AS json_type,
        count(*) AS record_count, min(extracted_at) AS first_seen, max(extracted_at) AS last_seen
    FROM fields
    GROUP BY ALL
)
SELECT *,
    field_name NOT IN (
        'uuid', 'title', 'description', 'keywords', 'snippet', 'url', 'image_url', 'language',
        'published_on', 'published_at', 'source', 'categories', 'relevance_score', 'locale'
    ) AS is_new,
    count(*) FILTER (json_type <> 'null') OVER (PARTITION BY field_name) > 1 AS has_conflict
FROM seen
