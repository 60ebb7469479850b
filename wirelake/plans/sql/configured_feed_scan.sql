SELECT edition, extracted_at,
    CAST(row_number() OVER extraction AS INT) AS feed_rank, page, uuid, title
FROM landed_stories JOIN feed_editions USING (query_locale, query_language)
WHERE locale = query_locale AND language = query_language
WINDOW extraction AS (PARTITION BY edition, extracted_at ORDER BY page, response_id, position)
QUALIFY feed_rank <= coalesce(story_limit, 3)
