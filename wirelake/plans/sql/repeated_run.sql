SELECT published_date, count(bronze) AS bronze_rows, count(silver) AS silver_rows
FROM (
    SELECT published_date, 1 AS bronze FROM landed_stories
    UNION ALL BY NAME
    SELECT published_date, 1 AS silver
    FROM first_landed s LEFT JOIN landed_sources c ON s.source_domain = c.domain
)
GROUP BY ALL
