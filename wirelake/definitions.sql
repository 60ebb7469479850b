-- Definitions that the statements in the sql folders share. Times are UTC without a zone.
WITH
-- Every landed response with its outcome, and the records of the good ones.
responses AS NOT MATERIALIZED (
    SELECT *, CASE WHEN outcome = 'ok' THEN json_extract(body, '$.data[*]') END AS records
    FROM (
        SELECT * REPLACE (timezone('UTC', extracted_at) AS extracted_at),
            CASE
                WHEN http_status IS NULL OR http_status >= 400 THEN 'request_failed'
                WHEN body IS NULL OR NOT json_valid(body) THEN 'bad_json'
                WHEN json_type(body) <> 'OBJECT' THEN 'no_data'
                WHEN NOT list_contains(json_keys(body), 'data') THEN 'no_data'
                WHEN json_type(body, '$.data') <> 'ARRAY' THEN 'bad_data'
                WHEN json_array_length(body, '$.data') = 0 THEN 'empty'
                WHEN list_distinct(json_type(body, '$.data[*]')) <> ['OBJECT'] THEN 'bad_data'
                ELSE 'ok'
            END AS outcome
        FROM (
            SELECT 'top_stories' AS origin_endpoint, * FROM story_responses
            UNION ALL BY NAME
            SELECT 'sources' AS origin_endpoint, * FROM source_responses
        )
    )
),
landed_records AS NOT MATERIALIZED (
    SELECT origin_endpoint, response_id, extracted_at, query_locale, query_language, page,
        unnest(records) AS record, CAST(generate_subscripts(records, 1) - 1 AS INT) AS position
    FROM responses
),
landed_sources AS NOT MATERIALIZED (
    SELECT origin_endpoint, response_id, extracted_at, position,
        record ->> 'source_id' AS source_id, record ->> 'domain' AS domain,
        record ->> 'language' AS language, record ->> 'locale' AS locale,
        CASE json_type(record, '$.categories')
            WHEN 'ARRAY' THEN json_extract_string(record, '$.categories[*]')
            WHEN 'VARCHAR' THEN [record ->> 'categories']
        END AS categories
    FROM landed_records
    WHERE origin_endpoint = 'sources'
),
-- Archived and landed stories, each with its domain and publication time.
deliveries AS NOT MATERIALIZED (
    SELECT *,
        CAST(extracted_at AS DATE) AS extracted_date,
        regexp_extract(
            translate(url, chr(9) || chr(10) || chr(13), ''),
            '^[\x00-\x20]*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)', 1
        ) AS source_domain,
        coalesce(published_on, published_at) AS published,
        CASE WHEN regexp_full_match(
            published, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
        ) THEN
            CASE WHEN regexp_matches(published, '(Z|[+-]\d\d:\d\d)$')
                THEN timezone('UTC', TRY_CAST(published AS TIMESTAMPTZ))
                ELSE TRY_CAST(published AS TIMESTAMP)
            END
        END AS published_ts,
        CAST(published_ts AS DATE) AS published_date
    FROM (
        SELECT false AS is_landed, * REPLACE (timezone('UTC', extracted_at) AS extracted_at)
        FROM story_archive
        UNION ALL BY NAME
        SELECT true AS is_landed, * EXCLUDE (record),
            record ->> 'uuid' AS uuid, record ->> 'title' AS title,
            record ->> 'description' AS description, record ->> 'keywords' AS keywords,
            record ->> 'snippet' AS snippet, record ->> 'url' AS url,
            record ->> 'image_url' AS image_url, record ->> 'language' AS language,
            record ->> 'published_on' AS published_on, record ->> 'published_at' AS published_at,
            record ->> 'source' AS source, record ->> 'locale' AS locale,
            TRY_CAST(record ->> 'relevance_score' AS DOUBLE) AS relevance_score,
            CASE WHEN json_type(record, '$.categories') = 'ARRAY'
                THEN json_extract_string(record, '$.categories[*]')
            END AS categories
        FROM landed_records
        WHERE origin_endpoint = 'top_stories'
    )
),
archived AS NOT MATERIALIZED (SELECT * FROM deliveries WHERE NOT is_landed),
landed_stories AS NOT MATERIALIZED (SELECT * FROM deliveries WHERE is_landed),
-- Each uuid's first row, null being one uuid: in the archive, in the responses, and in both.
first_archived AS NOT MATERIALIZED (
    SELECT * FROM archived
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY extracted_at, response_id, position) = 1
),
first_landed AS NOT MATERIALIZED (
    SELECT * FROM landed_stories
    QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY extracted_at, response_id, position) = 1
),
first_of_all AS NOT MATERIALIZED (
    SELECT * FROM deliveries
    QUALIFY row_number() OVER (
        PARTITION BY uuid ORDER BY extracted_at, response_id, position, is_landed
    ) = 1
),
-- The archive's distinct stories, with the name that reports count them under.
stories AS NOT MATERIALIZED (
    SELECT s.*, c.domain IS NOT NULL AS is_listed,
        coalesce(c.domain, 'Fuente Desconocida') AS source_name,
        list_distinct([lower(name) FOR name IN coalesce(categories, [])]) AS category_set
    FROM first_archived s
    LEFT JOIN (SELECT DISTINCT domain FROM source_catalogue) c ON s.source_domain = c.domain
    WHERE uuid IS NOT NULL
),
snapshots AS NOT MATERIALIZED (
    SELECT * EXCLUDE (extracted_at), timezone('UTC', extracted_at) AS snapshot_at
    FROM source_snapshots
)
