WITH gaps AS (
    SELECT source, extracted_at,
        extracted_at - lag(extracted_at) OVER (PARTITION BY source ORDER BY extracted_at) AS gap
    FROM (SELECT DISTINCT * FROM archived WHERE source IS NOT NULL)
),
numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (PARTITION BY source ORDER BY extracted_at)
            AS burst
    FROM gaps
)
SELECT source, min(extracted_at) AS started_at, max(extracted_at) AS ended_at,
    count(*) AS deliveries
FROM numbered
GROUP BY source, burst
