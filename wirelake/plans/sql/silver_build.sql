SELECT uuid, response_id, position, title, coalesce(description, 'Sin descripción') AS description,
    url, source AS story_source_id, CAST(to_json(s.categories) AS VARCHAR) AS categories,
    published_ts, published_date, coalesce(length(title) < 50, false) AS is_short_title,
    source_domain, c.source_id, c.domain AS source_name,
    CAST(to_json(c.categories) AS VARCHAR) AS source_categories
FROM first_archived s LEFT JOIN source_catalogue c ON s.source_domain = c.domain
