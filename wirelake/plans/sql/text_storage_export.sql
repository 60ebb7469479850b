SELECT delivery_id,
    strftime(timezone('UTC', extracted_at), '%Y-%m-%d %H:%M:%S.%f') AS extracted_at,
    coalesce(uuid, '') AS uuid, coalesce(url, '') AS url, coalesce(title, '') AS title,
    coalesce(description, '') AS description, coalesce(published_at, '') AS published_at,
    coalesce(language, '') AS language,
    coalesce(CAST(to_json(categories) AS VARCHAR), '') AS categories, word_count,
    CASE WHEN rights IS NULL THEN ''
        ELSE CAST(json_merge_patch('{}', to_json(rights)) AS VARCHAR)
    END AS rights
FROM partner_stories
