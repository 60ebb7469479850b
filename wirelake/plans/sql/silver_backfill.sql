WITH sources AS (
    SELECT true AS is_current, domain FROM source_catalogue
    UNION ALL
    SELECT false, domain FROM snapshots WHERE snapshot_at = (SELECT min(snapshot_at) FROM snapshots)
)
SELECT published_date, c.domain AS source_name, count(*) AS row_count
FROM first_archived s
LEFT JOIN sources c ON s.source_domain = c.domain
    AND c.is_current = coalesce(published_date BETWEEN '2025-03-10' AND '2025-03-16', false)
GROUP BY ALL
