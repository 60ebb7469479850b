SELECT coalesce(c.domain, 'Fuente Desconocida') AS source_name, count(s.uuid) AS story_count
FROM first_archived s LEFT JOIN source_catalogue c ON s.source_domain = c.domain
GROUP BY ALL
ORDER BY source_name
