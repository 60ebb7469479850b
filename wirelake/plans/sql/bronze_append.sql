SELECT extracted_date, published_date, count(*) AS row_count, count(DISTINCT uuid) AS story_count
FROM deliveries
GROUP BY ALL
