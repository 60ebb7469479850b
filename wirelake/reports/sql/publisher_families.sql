WITH RECURSIVE listings AS (
    SELECT DISTINCT source_id, domain
    FROM (FROM source_snapshots UNION ALL FROM source_catalogue)
    WHERE source_id IS NOT NULL
),
spokes AS (
    SELECT source_id AS a, min(source_id) OVER (PARTITION BY domain) AS b
    FROM listings
    WHERE domain <> ''
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
families(source_id, family_id) USING KEY (source_id) AS (
    SELECT DISTINCT source_id, source_id FROM listings
    UNION ALL
    SELECT b, min(changed.family_id)
    FROM families changed
    JOIN links ON a = changed.source_id
    JOIN recurring.families known ON known.source_id = b AND changed.family_id < known.family_id
    GROUP BY b
),
counts AS (SELECT source AS source_id, count(*) AS story_count FROM stories GROUP BY ALL)
SELECT source_id, family_id, count(*) OVER members AS family_size,
    CAST(coalesce(sum(story_count) OVER members, 0) AS BIGINT) AS family_stories
FROM families LEFT JOIN counts USING (source_id)
WINDOW members AS (PARTITION BY family_id)
