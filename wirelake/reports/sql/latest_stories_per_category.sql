WITH candidates AS (
    SELECT * FROM (
        SELECT lower(language) AS language, unnest(category_set) AS category,
            uuid, title, source_domain, published_ts
        FROM stories
        WHERE language IS NOT NULL AND source_domain <> '' AND published_ts <= extracted_at
    )
    QUALIFY row_number() OVER (
        PARTITION BY language, category, source_domain ORDER BY published_ts DESC, uuid
    ) = 1
)
SELECT language, category,
    CAST(row_number() OVER (
        PARTITION BY language, category ORDER BY published_ts DESC, uuid
    ) AS INT) AS story_rank,
    uuid, title, source_domain, published_ts
FROM candidates
QUALIFY story_rank <= 5
