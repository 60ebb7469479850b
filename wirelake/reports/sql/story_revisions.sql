WITH compared AS (
    SELECT *, row_number() OVER in_order AS delivery_no, lag(title) OVER in_order AS old_title,
        concat_ws(
            ',',
            CASE WHEN title IS DISTINCT FROM lag(title) OVER in_order THEN 'title' END,
            CASE WHEN description IS DISTINCT FROM lag(description) OVER in_order
                THEN 'description' END,
            CASE WHEN url IS DISTINCT FROM lag(url) OVER in_order THEN 'url' END,
            CASE WHEN published IS DISTINCT FROM lag(published) OVER in_order THEN 'published' END
        ) AS changed_fields
    FROM (SELECT DISTINCT * FROM archived WHERE uuid IS NOT NULL)
    WINDOW in_order AS (PARTITION BY uuid ORDER BY extracted_at, response_id, position)
)
SELECT uuid, CAST(row_number() OVER (PARTITION BY uuid ORDER BY delivery_no) AS INT) AS revision_no,
    extracted_at, changed_fields, old_title, title AS new_title
FROM compared
WHERE delivery_no > 1 AND changed_fields <> ''
