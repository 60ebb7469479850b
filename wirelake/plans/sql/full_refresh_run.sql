WITH silver AS (
    SELECT coalesce(c.domain, 'Fuente Desconocida') AS source_name
    FROM first_landed s LEFT JOIN landed_sources c ON s.source_domain = c.domain
)
SELECT (SELECT count(*) FROM landed_stories) AS stories_extracted,
    (SELECT count(*) FROM landed_sources) AS sources_extracted,
    count(*) AS stories_processed,
    count(DISTINCT source_name) AS sources_aggregated
FROM silver
