WITH moments AS (
    SELECT *, (SELECT max(snapshot_at) FROM snapshots WHERE snapshot_at <= moment) AS in_force
    FROM (VALUES (TIMESTAMP '2025-03-15', false), (TIMESTAMP '2025-03-29', true))
        AS t(moment, is_later)
)
SELECT coalesce(c.domain, 'Fuente Desconocida') AS source_name,
    count(*) FILTER (NOT is_later) AS count_earlier, count(*) FILTER (is_later) AS count_later,
    count_later - count_earlier AS count_change
FROM stories s
JOIN moments ON s.extracted_at <= moment
LEFT JOIN snapshots c ON c.snapshot_at = in_force AND c.domain = s.source_domain
GROUP BY 1
