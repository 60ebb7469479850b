-- Lists are read by swapping quotes, which holds for items without quotes or escapes.
WITH with_nulls AS (
    SELECT CASE WHEN COLUMNS(*) NOT IN ('None', 'nan', 'NaT') THEN COLUMNS(*) END AS '\0'
    FROM legacy_stories
)
SELECT uuid, title, description, url, source,
    CAST(json(TRY_CAST(
        regexp_replace(replace(categories, '''', '"'), '\bNone([,\]])', 'null\1', 'g') AS JSON
    )) AS VARCHAR) AS categories,
    TRY_CAST(relevance_score AS DOUBLE) AS relevance_score,
    CASE WHEN regexp_matches(fecha_extraccion, '[+-]\d\d:\d\d$')
        THEN timezone('UTC', TRY_CAST(fecha_extraccion AS TIMESTAMPTZ))
        ELSE TRY_CAST(fecha_extraccion AS TIMESTAMP)
    END AS extracted_at,
    pais_consulta AS query_locale, idioma_consulta AS query_language,
    CASE WHEN regexp_matches(fecha_publicacion, '[+-]\d\d:\d\d$')
        THEN timezone('UTC', TRY_CAST(fecha_publicacion AS TIMESTAMPTZ))
        ELSE TRY_CAST(fecha_publicacion AS TIMESTAMP)
    END AS published_ts,
    TRY_CAST(fecha_particion AS DATE) AS stored_date,
    CAST(published_ts AS DATE) AS published_date,
    coalesce(stored_date <> published_date, false) AS day_moved
FROM with_nulls
