SELECT uuid, title, url, response_id, position, extracted_at, published_date
FROM first_landed s
WHERE NOT EXISTS (FROM story_archive a WHERE a.uuid IS NOT DISTINCT FROM s.uuid)
