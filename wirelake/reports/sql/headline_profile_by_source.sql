SELECT source_name, count(*) AS story_count,
    count(*) FILTER (length(title) < 50) / count(*) AS short_title_share,
    count(*) FILTER (description IS NULL) / count(*) AS no_description_share,
    median(length(title)) AS median_title_length
FROM stories
GROUP BY ALL
