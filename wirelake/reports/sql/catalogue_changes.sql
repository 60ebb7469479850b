WITH reloads AS (
    SELECT snapshot_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at
    FROM (SELECT DISTINCT snapshot_at FROM snapshots)
    QUALIFY previous_at IS NOT NULL
),
states AS (
    SELECT snapshot_at AS listed_at, source_id, min(domain) AS domain,
        list_sort(list(DISTINCT CAST(json_array(domain, language, locale, categories) AS VARCHAR)))
            AS versions
    FROM snapshots
    WHERE source_id IS NOT NULL
    GROUP BY snapshot_at, source_id
)
SELECT snapshot_at, source_id,
    CASE
        WHEN earlier.versions IS NULL THEN 'added'
        WHEN later.versions IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change,
    earlier.domain AS old_domain, later.domain AS new_domain
FROM (FROM reloads JOIN states ON listed_at = previous_at) earlier
FULL JOIN (FROM reloads JOIN states ON listed_at = snapshot_at) later USING (snapshot_at, source_id)
WHERE earlier.versions IS DISTINCT FROM later.versions
