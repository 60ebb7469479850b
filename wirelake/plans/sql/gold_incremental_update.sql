WITH counted AS (
    SELECT * FROM first_archived
    UNION ALL
    SELECT * FROM first_landed ANTI JOIN story_archive USING (uuid)
)
SELECT coalesce(c.domain, 'Fuente Desconocida') AS source_name,
    count(*) FILTER (NOT is_landed) AS count_before, count(*) FILTER (is_landed) AS count_added,
    count(*) AS story_count
FROM counted s LEFT JOIN source_catalogue c ON s.source_domain = c.domain
WHERE uuid IS NOT NULL
GROUP BY ALL
