SELECT response_id, position, uuid,
    concat_ws(
        ',',
        CASE WHEN coalesce(uuid, '') = '' THEN 'no_uuid' END,
        CASE WHEN trim(coalesce(title, ''), ' ') = '' THEN 'no_title' END,
        CASE WHEN coalesce(source_domain, '') = '' THEN 'no_domain' END,
        CASE WHEN published_ts IS NULL THEN 'no_time' END
    ) AS reasons
FROM archived
WHERE reasons <> ''
