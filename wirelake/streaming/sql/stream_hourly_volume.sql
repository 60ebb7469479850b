SELECT date_trunc('hour', extracted_at) AS hour_start, query_locale, query_language,
    count(*) AS deliveries, count(*) FILTER (length(title) < 50) AS short_titles,
    count(*) FILTER (description IS NULL) AS no_descriptions
FROM (SELECT DISTINCT * FROM archived)
GROUP BY ALL
