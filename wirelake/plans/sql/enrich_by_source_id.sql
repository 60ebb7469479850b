SELECT uuid, url, source AS story_source_id, CAST(to_json(s.categories) AS VARCHAR) AS categories,
    c.source_id, c.domain AS source_name,
    CAST(to_json(c.categories) AS VARCHAR) AS source_categories
FROM first_archived s LEFT JOIN source_catalogue c ON s.source = c.source_id
