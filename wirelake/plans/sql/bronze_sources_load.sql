SELECT * REPLACE (CAST(to_json(categories) AS VARCHAR) AS categories)
FROM (
    SELECT source_id, domain, language, locale, categories, extracted_at, origin_endpoint
    FROM landed_sources
    UNION ALL BY NAME
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at)
    FROM source_catalogue
    WHERE NOT EXISTS (FROM landed_sources)
)
