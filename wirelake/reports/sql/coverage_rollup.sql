SELECT ['both', 'locale', 'language', 'total'][grouping(locale, language) + 1] AS level,
    locale, language, count(*) AS story_count,
    count(DISTINCT source_domain) FILTER (is_listed) AS source_count,
    count(*) FILTER (is_listed) / count(*) AS matched_share
FROM stories
GROUP BY CUBE (locale, language)
HAVING count(*) > 0
