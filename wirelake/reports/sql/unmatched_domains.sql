WITH unlisted AS (
    SELECT source_domain, count(*) AS story_count, min(extracted_at) AS first_seen
    FROM stories
    WHERE NOT is_listed
    GROUP BY ALL
),
forms AS (
    SELECT domain,
        regexp_replace(
            regexp_replace(regexp_replace(lower(trim(domain, ' ')), '(?s).*@', ''), ':\d+$', ''),
            '^www\.', ''
        ) AS plain
    FROM (SELECT domain FROM source_catalogue UNION SELECT source_domain FROM unlisted)
),
suggestions AS (
    SELECT plain, min(domain) AS suggested_domain
    FROM forms SEMI JOIN source_catalogue USING (domain)
    WHERE plain <> ''
    GROUP BY ALL
)
SELECT unlisted.*, suggested_domain
FROM unlisted LEFT JOIN forms ON source_domain = domain LEFT JOIN suggestions USING (plain)
