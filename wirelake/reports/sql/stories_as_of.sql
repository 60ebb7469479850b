SELECT uuid, title, url, source, extracted_at,
    count(DISTINCT (response_id, position)) OVER (PARTITION BY uuid) AS deliveries
FROM archived
WHERE extracted_at <= TIMESTAMP '2025-03-20'
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY extracted_at, response_id, position) = 1
