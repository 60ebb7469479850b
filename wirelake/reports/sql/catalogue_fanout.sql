WITH repeated AS (
    SELECT domain, count(*) AS catalogue_rows, count(DISTINCT source_id) AS source_ids
    FROM source_catalogue
    WHERE domain IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT domain, catalogue_rows, source_ids, count(source_domain) AS story_count,
    count(source_domain) * (catalogue_rows - 1) AS extra_rows
FROM repeated LEFT JOIN first_archived ON domain = source_domain
GROUP BY domain, catalogue_rows, source_ids
