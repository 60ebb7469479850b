WITH arrivals AS (
    SELECT uuid, extracted_at, source_domain, snapshot_at
    FROM stories
    ASOF LEFT JOIN (SELECT DISTINCT snapshot_at FROM snapshots) ON extracted_at >= snapshot_at
)
SELECT s.*, c.source_id, CAST(to_json(c.categories) AS VARCHAR) AS source_categories
FROM arrivals s
LEFT JOIN snapshots c ON c.snapshot_at = s.snapshot_at AND c.domain = s.source_domain
