WITH carried AS (
    SELECT *, count(*) OVER (PARTITION BY edition) AS size
    FROM (
        SELECT DISTINCT query_locale || '-' || query_language AS edition, uuid
        FROM story_archive
        WHERE uuid IS NOT NULL
    )
)
SELECT a.edition AS edition_a, b.edition AS edition_b, a.size AS stories_a, b.size AS stories_b,
    count(*) AS shared_stories, count(*) / (a.size + b.size - count(*)) AS overlap
FROM carried a JOIN carried b ON a.uuid = b.uuid AND a.edition < b.edition
GROUP BY a.edition, b.edition, a.size, b.size
