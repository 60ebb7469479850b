WITH kept AS (
    SELECT * FROM landed_stories
    WHERE query_locale = 'us' AND query_language = 'en' AND position < 3
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY extracted_at, response_id, position) = 1
),
sources AS (SELECT * FROM landed_sources WHERE locale = 'us' AND language = 'en')
SELECT coalesce(c.domain, 'Fuente Desconocida') AS source_name, count(s.uuid) AS story_count
FROM kept s LEFT JOIN sources c ON s.source_domain = c.domain
GROUP BY ALL
