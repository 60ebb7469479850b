WITH runs AS (
    SELECT run_id, count(*) AS write_count,
        timezone('UTC', min(written_at)) AS first_write,
        timezone('UTC', max(written_at)) AS last_write,
        max(written_at) FILTER (table_name = 'top_stories') AS stories_at,
        max(written_at) FILTER (table_name = 'sources') AS sources_at,
        max(written_at) FILTER (table_name = 'top_stories_enriched') AS silver_at,
        max(written_at) FILTER (table_name = 'news_count_by_source') AS gold_at
    FROM (SELECT DISTINCT * FROM write_log)
    GROUP BY ALL
)
SELECT run_id, write_count, first_write, last_write,
    CASE
        WHEN silver_at IS NULL OR gold_at IS NULL THEN 'unfinished'
        WHEN silver_at < stories_at OR silver_at < sources_at OR gold_at < silver_at
            THEN 'out_of_order'
        WHEN stories_at IS NULL OR sources_at IS NULL THEN 'stale_input'
        ELSE 'complete'
    END AS status
FROM runs
