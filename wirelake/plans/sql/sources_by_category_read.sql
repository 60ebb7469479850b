SELECT source_id, domain, language, locale, CAST(to_json(c.categories) AS VARCHAR) AS categories
FROM source_catalogue c
WHERE list_contains(c.categories, 'markets')
