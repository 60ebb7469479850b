SELECT response_id, position, uuid, title, description, keywords, snippet, url, image_url, language,
    published_on, published_at, source, CAST(to_json(categories) AS VARCHAR) AS categories,
    relevance_score, locale, page, extracted_at, origin_endpoint, query_locale, query_language,
    published_ts, published_date
FROM landed_stories
