SELECT source_id, domain, language, locale, CAST(to_json(categories) AS VARCHAR) AS categories,
    snapshot_at
FROM snapshots
WHERE snapshot_at <= TIMESTAMP '2025-03-20'
QUALIFY snapshot_at = max(snapshot_at) OVER ()
