SELECT published_date, CAST(hour(published_ts) AS INT) AS published_hour, count(*) AS row_count,
    count(DISTINCT uuid) AS story_count, min(published_ts) AS first_published,
    max(published_ts) AS last_published
FROM archived
GROUP BY ALL
