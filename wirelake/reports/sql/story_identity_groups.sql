WITH RECURSIVE addresses AS (
    SELECT * FROM (SELECT uuid, url FROM story_archive UNION SELECT uuid, url FROM partner_stories)
    WHERE uuid <> ''
),
spokes AS (SELECT uuid AS a, min(uuid) OVER (PARTITION BY url) AS b FROM addresses WHERE url <> ''),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
least_reached(uuid, group_uuid) USING KEY (uuid) AS (
    SELECT DISTINCT uuid, uuid FROM addresses
    UNION ALL
    SELECT b, min(changed.group_uuid)
    FROM least_reached changed
    JOIN links ON a = changed.uuid
    JOIN recurring.least_reached known ON known.uuid = b AND changed.group_uuid < known.group_uuid
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY group_uuid) AS group_size
FROM least_reached
