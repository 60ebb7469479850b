WITH matches AS (
    SELECT source, is_listed AS by_domain,
        EXISTS (FROM source_catalogue WHERE source_id = source) AS by_id,
        EXISTS (FROM source_catalogue WHERE source_id = source AND domain = source_domain)
            AS by_both
    FROM stories
)
SELECT source,
    CASE
        WHEN by_both THEN 'agree'
        WHEN by_domain AND by_id THEN 'conflict'
        WHEN by_domain THEN 'domain_only'
        WHEN by_id THEN 'id_only'
        ELSE 'neither'
    END AS outcome,
    count(*) AS story_count
FROM matches
GROUP BY ALL
