WITH reloads AS (
    SELECT snapshot_at, lead(snapshot_at) OVER (ORDER BY snapshot_at) AS next_at
    FROM (SELECT DISTINCT snapshot_at FROM snapshots)
),
versions AS (
    SELECT DISTINCT snapshot_at, next_at,
        struct_pack(
            source_id, domain, language, locale,
            categories := CAST(to_json(categories) AS VARCHAR)
        ) AS version
    FROM snapshots JOIN reloads USING (snapshot_at)
    WHERE source_id IS NOT NULL
),
starts AS (
    SELECT *, CASE WHEN lag(next_at) OVER in_time IS DISTINCT FROM snapshot_at
        THEN snapshot_at END AS started_at
    FROM versions
    WINDOW in_time AS (PARTITION BY version ORDER BY snapshot_at)
)
SELECT version.*, max(started_at) OVER in_time AS valid_from, next_at AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY version ORDER BY snapshot_at)
QUALIFY next_at IS NULL OR lead(snapshot_at) OVER in_time IS DISTINCT FROM next_at
