"""Build tables for the stories and sources endpoints from landed responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, floor, lit, struct
from pyspark.sql.types import StructType

from wirelake.lake.scratch import materialize
from wirelake.operators.enrich import with_publication_day
from wirelake.operators.sequences import with_running_total
from wirelake.schemas import EDITION_KEY, SOURCES_ENDPOINT, STORIES_ENDPOINT, STORY
from wirelake.settings import DEFAULT_STORY_LIMIT, UNFILTERED_FEED, FeedSettings
from wirelake.sources.responses import parse_responses, unnest_records

_RESPONSES_PER_CHUNK = 1024


def filter_responses_by_edition(
    responses: DataFrame, settings: FeedSettings
) -> DataFrame:
    """Return the story responses whose requested locale and language match `settings`."""
    return responses.filter(_matches_edition(settings, *EDITION_KEY))


def story_records(
    responses: DataFrame, settings: FeedSettings = UNFILTERED_FEED
) -> DataFrame:
    """Return one bronze story per record, with lineage and publication date. Duplicates are kept.

    `settings` filters responses by requested locale and language and keeps the first `limit`
    records of each. If present, the `records_wanted` column also caps the records per response.
    """
    parsed = parse_responses(
        filter_responses_by_edition(responses, settings), settings.story_record
    )
    if "records_wanted" in responses.columns:
        parsed = parsed.filter(col("position") < col("records_wanted"))
    lineage_cols = ["extracted_at", *EDITION_KEY, "response_id", "page"]
    stories = unnest_records(parsed, settings.story_record, *lineage_cols)
    if settings.limit is not None:
        stories = stories.filter(col("position") < settings.limit)
    return with_publication_day(
        stories.withColumn("origin_endpoint", lit(STORIES_ENDPOINT))
    )


def source_records(
    responses: DataFrame, settings: FeedSettings = UNFILTERED_FEED
) -> DataFrame:
    """Return one bronze source per record, with lineage. Duplicates are kept.

    `settings` filters on each source's own locale and language. The story limit does not apply.
    """
    sources = unnest_records(
        responses, settings.source_record, "extracted_at", "response_id"
    )
    filtered = sources.filter(_matches_edition(settings, "locale", "language"))
    return filtered.withColumn("origin_endpoint", lit(SOURCES_ENDPOINT))


def scan_editions(
    responses: DataFrame,
    editions: DataFrame,
    record_schema: StructType = STORY,
    *,
    limited: bool = True,
) -> DataFrame:
    """Return the configured editions' stories, ranked across pages within each extraction.

    Only records whose own locale and language match the edition are included. `feed_rank` runs from
    1 to the edition's `story_limit`, or to the last story if `limited` is false.
    """
    extraction_key = ["edition", "extracted_at"]
    edition_responses = responses.join(editions, list(EDITION_KEY))
    stories = unnest_records(
        edition_responses,
        record_schema,
        *extraction_key,
        *EDITION_KEY,
        "story_limit",
        "page",
        "response_id",
    ).filter(
        (col("locale") == col("query_locale"))
        & (col("language") == col("query_language"))
    )
    ranked = with_running_total(
        materialize(stories),
        "feed_rank",
        lit(1),
        keys=extraction_key,
        order=["page", "response_id", "position"],
        chunk=struct("page", floor(col("response_id") / _RESPONSES_PER_CHUNK)),
    ).withColumn("feed_rank", col("feed_rank") + 1)
    if limited:
        limit = coalesce("story_limit", lit(DEFAULT_STORY_LIMIT))
        ranked = ranked.filter(col("feed_rank") <= limit)
    return ranked.drop("story_limit")


def scan_edition(responses: DataFrame, settings: FeedSettings) -> DataFrame:
    """Run `scan_editions` for the single edition specified by `settings`."""
    editions = build_edition_frame(responses.sparkSession, settings)
    limited = settings.limit is not None
    return scan_editions(responses, editions, settings.story_record, limited=limited)


def build_edition_frame(spark: SparkSession, settings: FeedSettings) -> DataFrame:
    """Build a single-row editions DataFrame from `settings`."""
    if settings.locale is None or settings.language is None:
        raise ValueError("an edition needs both a locale and a language")
    return spark.range(1, numPartitions=1).select(
        lit(f"{settings.locale}-{settings.language}").alias("edition"),
        lit(settings.locale).alias("query_locale"),
        lit(settings.language).alias("query_language"),
        lit(settings.limit).cast("int").alias("story_limit"),
    )


def _matches_edition(
    settings: FeedSettings, locale_col: str, language_col: str
) -> Column:
    condition = lit(True)
    for name, value in (
        (locale_col, settings.locale),
        (language_col, settings.language),
    ):
        if value is not None:
            condition &= col(name) == value
    return condition
