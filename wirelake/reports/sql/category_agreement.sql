WITH declared AS (SELECT domain, lower(unnest(categories)) AS category FROM source_catalogue),
labels AS (
    SELECT *, EXISTS (
        FROM declared d WHERE d.domain = s.source_name AND d.category = s.category
    ) AS is_declared
    FROM (SELECT uuid, source_name, unnest(category_set) AS category FROM stories WHERE is_listed) s
),
undeclared AS (
    SELECT source_name, category AS top_undeclared
    FROM labels
    WHERE NOT is_declared
    GROUP BY source_name, category
    QUALIFY row_number() OVER (PARTITION BY source_name ORDER BY count(*) DESC, category) = 1
)
SELECT source_name, count(DISTINCT uuid) AS story_count,
    count(DISTINCT uuid) FILTER (is_declared) AS agreeing_count, top_undeclared
FROM labels LEFT JOIN undeclared USING (source_name)
GROUP BY ALL
