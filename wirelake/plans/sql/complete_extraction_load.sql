WITH attempts AS (
    SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at),
        CASE
            WHEN http_status IS NULL OR http_status >= 400 OR NOT json_valid(body) THEN NULL
            WHEN json_type(body, '$.data') = 'ARRAY'
                AND list_has_all(['OBJECT'], json_type(body, '$.data[*]'))
            THEN [
                record ->> if(origin_endpoint = 'sources', 'source_id', 'uuid')
                FOR record IN json_extract(body, '$.data[*]')
            ]
        END AS record_keys
    FROM page_attempts
),
answers AS (
    SELECT * FROM attempts
    QUALIFY row_number() OVER (
        PARTITION BY origin_endpoint, query_locale, query_language, extracted_at, page
        ORDER BY record_keys IS NULL, requested_at, response_id
    ) = 1
),
extractions AS (
    SELECT origin_endpoint, query_locale, query_language, extracted_at, max(page) AS last_page,
        min(page) = 1 AND count(record_keys) = max(page)
            AND coalesce(arg_max(len(record_keys) < query_limit, page), false) AS is_complete,
        flatten(list(coalesce(record_keys, []))) AS sent
    FROM answers
    GROUP BY origin_endpoint, query_locale, query_language, extracted_at
),
judged AS (
    SELECT *, is_complete AND (
        origin_endpoint = 'top_stories'
        OR extracted_at = max(extracted_at) FILTER (is_complete AND len(sent) > 0)
            OVER (PARTITION BY origin_endpoint, query_locale, query_language)
    ) AS is_stored
    FROM extractions
)
SELECT origin_endpoint, query_locale, query_language, extracted_at, last_page, is_complete,
    if(is_stored, len(sent), 0) AS stored_rows,
    if(is_stored, len(list_distinct(sent)), 0) AS stored_keys
FROM judged
