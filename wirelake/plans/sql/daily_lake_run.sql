WITH listed AS (
    SELECT source_id, domain, categories FROM landed_sources
    UNION ALL
    SELECT source_id, domain, categories FROM source_catalogue
    WHERE NOT EXISTS (FROM landed_sources)
),
kept AS (
    SELECT uuid, response_id, source_domain FROM first_archived
    UNION ALL
    SELECT uuid, response_id, source_domain FROM first_landed s
    WHERE NOT EXISTS (FROM story_archive a WHERE a.uuid IS NOT DISTINCT FROM s.uuid)
)
SELECT uuid, response_id, source_id, domain AS source_name,
    CAST(to_json(categories) AS VARCHAR) AS source_categories,
    count(uuid) OVER (PARTITION BY coalesce(domain, 'Fuente Desconocida')) AS gold_count
FROM kept LEFT JOIN listed ON source_domain = domain
