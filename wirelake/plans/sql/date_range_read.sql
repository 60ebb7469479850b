SELECT uuid, title, url, response_id, position, published_ts, published_date
FROM archived
WHERE published_date BETWEEN '2025-03-17' AND '2025-03-23'
