SELECT coalesce(c.domain, 'Fuente Desconocida') AS source_name, count(s.uuid) AS story_count,
    (SELECT count(*) FROM deliveries) AS bronze_rows
FROM first_of_all s LEFT JOIN source_catalogue c ON s.source_domain = c.domain
GROUP BY 1
