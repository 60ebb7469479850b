WITH batch AS (
    SELECT source_id, domain, language, locale, categories FROM landed_sources
    WHERE source_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_id ORDER BY extracted_at DESC, response_id DESC, position DESC
    ) = 1
)
SELECT * REPLACE (CAST(to_json(categories) AS VARCHAR) AS categories)
FROM (
    SELECT *,
        CASE WHEN source_id IN (SELECT source_id FROM source_catalogue)
            THEN 'updated' ELSE 'inserted'
        END AS action
    FROM batch
    UNION ALL
    SELECT source_id, domain, language, locale, categories, 'kept'
    FROM source_catalogue ANTI JOIN batch USING (source_id)
)
