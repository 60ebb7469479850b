WITH counts AS (
    SELECT locale, source_domain, is_listed, count(*) AS story_count,
        count(*) / sum(count(*)) OVER (PARTITION BY locale) AS locale_share
    FROM stories
    GROUP BY locale, source_domain, is_listed
)
SELECT locale,
    CAST(row_number() OVER (PARTITION BY locale ORDER BY story_count DESC, source_domain) AS INT)
        AS source_rank,
    source_domain AS source_name, story_count, locale_share
FROM counts
WHERE is_listed
QUALIFY source_rank <= 10
