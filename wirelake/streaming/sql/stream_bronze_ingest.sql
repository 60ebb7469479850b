SELECT response_id, position, extracted_at, query_locale, query_language, uuid, title, url,
    published_date
FROM landed_stories
