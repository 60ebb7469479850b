WITH latest AS (
    SELECT * FROM deliveries
    WHERE uuid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY uuid, is_landed ORDER BY extracted_at DESC, response_id DESC, position DESC
    ) = 1
)
SELECT uuid, title, description, url, extracted_at,
    CASE
        WHEN NOT is_landed THEN 'kept'
        WHEN count(*) OVER (PARTITION BY uuid) = 2 THEN 'updated'
        ELSE 'inserted'
    END AS action
FROM latest
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY extracted_at DESC, is_landed) = 1
