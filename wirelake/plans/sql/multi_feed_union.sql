SELECT uuid, feed, timezone('UTC', extracted_at) AS extracted_at, title, url, source, word_count,
    rights.paywalled AS paywalled,
    CAST(count(DISTINCT feed) OVER (PARTITION BY uuid) AS INT) AS feed_count
FROM (
    SELECT 'main' AS feed, * FROM story_archive
    UNION ALL BY NAME
    SELECT 'partner' AS feed, * FROM partner_stories
)
QUALIFY row_number() OVER (
    PARTITION BY uuid ORDER BY extracted_at, feed, response_id, position, delivery_id
) = 1
