"""End-to-end batch jobs that run on a directory of input tables.

Each job takes `(spark, data_dir)`, runs in its own scratch lake and returns the resulting data.
To run a job against a persistent lake, call the underlying functions directly.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    when,
)

from wirelake.errors import RunInterruptedError
from wirelake.functions.stories import extracted_date
from wirelake.lake import AppendTable, Lake
from wirelake.lake.scratch import materialize
from wirelake.operators.counts import compare_counts
from wirelake.operators.dedup import keep_first
from wirelake.operators.enrich import (
    UNKNOWN_SOURCE,
    EnrichmentRules,
    MatchBy,
    enrich_stories,
    with_publication_day,
)
from wirelake.operators.frames import in_days, lists_as_json, union_all
from wirelake.operators.joins import null_safe_join
from wirelake.operators.profile import count_nulls_by_column
from wirelake.operators.snapshots import earliest_snapshot
from wirelake.plans import bronze, catalogue, exports, gold, merges, runs, silver
from wirelake.plans.attempts import load_complete_extractions
from wirelake.plans.compaction import TARGET_FILE_BYTES, compact_days, files_per_day
from wirelake.plans.quarantine import load_with_quarantine, quarantine, validate_stories
from wirelake.schemas import (
    DELIVERY_KEY,
    EDITION_KEY,
    EXTRACTION_KEY,
    LISTED_SOURCE,
    SOURCE,
    SOURCES_ENDPOINT,
    STORIES_ENDPOINT,
    STORY,
    TEXT,
    STORY_WITH_EXTRA_KEYS,
    columns,
)
from wirelake.session import run_concurrently
from wirelake.settings import UNFILTERED_FEED, FeedSettings
from wirelake.sources.discovery import infer_record_schema, profile_stored_keys
from wirelake.sources.feed import scan_editions, story_records
from wirelake.sources.inputs import read_input
from wirelake.sources.responses import get_response_outcomes

logger = logging.getLogger(__name__)


# End-to-end pipeline runs


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    settings: FeedSettings = UNFILTERED_FEED,
) -> DataFrame:
    """Load all landed responses through bronze, silver and gold; return the four row counts."""
    lake = Lake(spark, lake_dir) if lake_dir else Lake.scratch(spark)
    summary = runs.run_full_refresh(
        lake, *_read_landed_responses(spark, data_dir), settings
    )
    return summary.to_frame(spark)


def default_edition_run(
    spark: SparkSession,
    data_dir: str,
    locale: str | None = None,
    language: str | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Run a full refresh for one country, language and story limit; return gold."""
    lake = Lake.scratch(spark)
    settings = FeedSettings.resolve(locale, language, limit)
    runs.run_full_refresh(lake, *_read_landed_responses(spark, data_dir), settings)
    return gold.read_gold(lake)


def repeated_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh twice to verify idempotency; return daily row counts."""
    lake = Lake.scratch(spark)
    responses = _read_landed_responses(spark, data_dir)
    runs.run_full_refresh(lake, *responses)
    with runs.leaving_rows_unchanged(lake):
        runs.run_full_refresh(lake.next_run(), *responses)
    return _join_daily_counts(
        _count_rows_per_day(lake.bronze_stories.read(), "bronze_rows"),
        _count_rows_per_day(lake.silver.read(), "silver_rows"),
    )


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a daily load after bronze and resume it; return gold with the bronze row count."""
    lake = Lake.scratch(spark)
    archive = read_input(spark, data_dir, "story_archive")
    bronze.import_bronze(lake, archive, read_input(spark, data_dir, "source_catalogue"))
    responses = read_input(spark, data_dir, "story_responses")
    try:
        runs.run_daily_load(
            lake.next_run(), responses, "landed", stop_after=runs.Stage.BRONZE
        )
    except RunInterruptedError as error:
        logger.warning("%s; starting it again", error)
    runs.run_daily_load(lake.next_run(), responses, "landed")
    bronze_count = lake.bronze_stories.read().select(count("*")).scalar()
    return gold.read_gold(lake).withColumn("bronze_rows", bronze_count)


def daily_lake_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load a day's new stories and catalogue; return silver joined to gold counts."""
    lake = Lake.scratch(spark)
    archive = read_input(spark, data_dir, "story_archive")
    bronze.import_bronze(lake, archive, read_input(spark, data_dir, "source_catalogue"))
    silver.rebuild_silver(lake, catalogue.read_catalogue(lake))
    gold.rebuild_gold(lake)

    stories, sources = _read_landed_responses(spark, data_dir)
    runs.run_daily_load(
        lake.next_run(), stories, "landed", source_responses=sources, only_new=True
    )
    counts = lake.gold.read().toDF("gold_name", "gold_count")
    join_condition = coalesce("source_name", lit(UNKNOWN_SOURCE)) == col("gold_name")
    joined_df = lists_as_json(lake.silver.read(), "source_categories").join(
        counts, join_condition, "left"
    )
    return joined_df.select(
        "uuid",
        "response_id",
        "source_id",
        "source_name",
        "source_categories",
        "gold_count",
    )


# Bronze


def bronze_stories_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten landed story responses into bronze with audit and date columns; return the table."""
    lake = Lake.scratch(spark)
    bronze.reload_stories(lake, read_input(spark, data_dir, "story_responses"))
    return lists_as_json(lake.bronze_stories.read(), "categories").select(
        *DELIVERY_KEY,
        *STORY.names,
        "page",
        "extracted_at",
        "origin_endpoint",
        *EDITION_KEY,
        "published_ts",
        "published_date",
    )


def discovered_keys_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze with a schema inferred from the feed; return how often each key is populated."""
    lake = Lake.scratch(spark)
    responses = read_input(spark, data_dir, "story_responses")
    record_schema = infer_record_schema(responses, STORY)
    bronze.reload_stories(lake, responses, FeedSettings(story_record=record_schema))
    counts = profile_stored_keys(lake.bronze_stories.read(), record_schema)
    return counts.withColumn("is_discovered", ~col("column_name").isin(STORY.names))


def bronze_sources_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the stored catalogue with the landed reload; return the table."""
    lake = Lake.scratch(spark)
    catalogue.store_catalogue(lake, read_input(spark, data_dir, "source_catalogue"))
    bronze.reload_sources(lake, read_input(spark, data_dir, "source_responses"))
    return lists_as_json(catalogue.read_catalogue(lake), "categories").select(
        *LISTED_SOURCE.names
    )


def bronze_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append daily batches to the archive; return counts by extraction and publication date."""
    lake = Lake.scratch(spark)
    bronze.import_stories(lake, read_input(spark, data_dir, "story_archive"))
    bronze.append_daily_batches(
        lake, read_input(spark, data_dir, "story_responses"), "landed"
    )
    return (
        lake.bronze_stories.read()
        .groupBy(extracted_date(), "published_date")
        .agg(count("*").alias("row_count"), count_distinct("uuid").alias("story_count"))
    )


def incremental_story_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the landed stories not already in the archive; return the appended rows."""
    lake = Lake.scratch(spark)
    bronze.import_stories(lake, read_input(spark, data_dir, "story_archive"))
    bronze.append_new_stories(
        lake, read_input(spark, data_dir, "story_responses"), "landed"
    )
    return lake.bronze_stories.read_batch("landed").select(
        "uuid", "title", "url", *DELIVERY_KEY, "extracted_at", "published_date"
    )


def complete_extraction_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only extractions with no missing pages; return bronze counts per extraction."""
    lake = Lake.scratch(spark)
    states = load_complete_extractions(
        lake, read_input(spark, data_dir, "page_attempts")
    )
    stories = lake.bronze_stories.read().select(
        *EXTRACTION_KEY, col("uuid").alias("key")
    )
    bronze_counts = (
        stories.union(lake.bronze_sources.read().select(*EXTRACTION_KEY, "source_id"))
        .groupBy(*EXTRACTION_KEY)
        .agg(
            count("*").alias("stored_rows"), count_distinct("key").alias("stored_keys")
        )
    )
    status_df = states.select(
        *EXTRACTION_KEY, "last_page", isnull("reason").alias("is_complete")
    )
    return status_df.join(bronze_counts, list(EXTRACTION_KEY), "left").fillna(0)


def configured_feed_scan(
    spark: SparkSession, data_dir: str, limited: bool = True
) -> DataFrame:
    """Return the top stories per extraction for each configured edition, up to its story limit."""
    stories = scan_editions(
        read_input(spark, data_dir, "story_responses"),
        read_input(spark, data_dir, "feed_editions"),
        columns(uuid=TEXT, title=TEXT, locale=TEXT, language=TEXT),
        limited=limited,
    )
    rank = col("feed_rank").cast("int")
    return stories.select("edition", "extracted_at", rank, "page", "uuid", "title")


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landed responses that cannot be loaded; return every response's outcome."""
    lake = Lake.scratch(spark)
    stories, sources = _read_landed_responses(spark, data_dir)

    def triage_responses(
        endpoint: str, responses: DataFrame, rejected: AppendTable
    ) -> DataFrame:
        outcomes = materialize(get_response_outcomes(responses))
        quarantine(rejected, outcomes)
        origin = lit(endpoint).alias("origin_endpoint")
        return outcomes.select(origin, "response_id", "outcome", "record_count")

    return union_all(
        run_concurrently(
            spark,
            partial(triage_responses, STORIES_ENDPOINT, stories, lake.rejected_stories),
            partial(triage_responses, SOURCES_ENDPOINT, sources, lake.rejected_sources),
        )
    )


def story_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine archived stories that fail silver validation; return them with the reasons."""
    archive = read_input(spark, data_dir, "story_archive")
    _, invalid_df = validate_stories(Lake.scratch(spark), archive, "archive")
    return invalid_df.select(*DELIVERY_KEY, "uuid", "reasons")


# Silver and gold


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, clean and enrich the archive into silver; return its main columns."""
    silver_df = _build_lake_with_silver(spark, data_dir).silver.read()
    return lists_as_json(silver_df, "categories", "source_categories").select(
        "uuid",
        *DELIVERY_KEY,
        "title",
        "description",
        "url",
        "story_source_id",
        "categories",
        "published_ts",
        "published_date",
        "is_short_title",
        "source_domain",
        "source_id",
        "source_name",
        "source_categories",
    )


def enrich_by_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched silver rows, preferring the feed's source id over the URL as the join key."""
    enriched_df = enrich_stories(
        keep_first(read_input(spark, data_dir, "story_archive")),
        read_input(spark, data_dir, "source_catalogue"),
        EnrichmentRules(match_by=MatchBy.SOURCE_ID),
    )
    return lists_as_json(enriched_df, "categories", "source_categories").select(
        "uuid",
        "url",
        "story_source_id",
        "categories",
        "source_id",
        "source_name",
        "source_categories",
    )


def silver_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the silver partitions that landed stories affect; return daily before/after counts."""
    lake = Lake.scratch(spark)
    sources = read_input(spark, data_dir, "source_catalogue")
    responses = read_input(spark, data_dir, "story_responses")
    bronze.import_stories(lake, read_input(spark, data_dir, "story_archive"))
    silver.rebuild_silver(lake, sources)
    counts_before, _ = run_concurrently(
        spark,
        lambda: materialize(_count_rows_per_day(lake.silver.read(), "rows_before")),
        lambda: bronze.append_stories(lake, responses, "landed"),
    )
    days = silver.refresh_silver(lake, sources)
    is_changed = lit(True) if days is None else in_days("published_date", days)
    counts_after = _count_rows_per_day(lake.silver.read(), "rows_after")
    return _join_daily_counts(counts_before, counts_after).withColumn(
        "changed", is_changed
    )


def silver_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 16),
) -> DataFrame:
    """Backfill a stale silver date range with the current catalogue; count by date and source."""
    lake = Lake.scratch(spark)
    bronze.import_stories(lake, read_input(spark, data_dir, "story_archive"))
    silver.rebuild_silver(
        lake, earliest_snapshot(read_input(spark, data_dir, "source_snapshots"))
    )
    current_catalogue = read_input(spark, data_dir, "source_catalogue")
    silver.backfill_silver(lake, current_catalogue, first_day, last_day)
    by_day_and_source = lake.silver.read().groupBy("published_date", "source_name")
    return by_day_and_source.agg(count("*").alias("row_count"))


def gold_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from the archive and gold from silver; return gold."""
    lake = _build_lake_with_silver(spark, data_dir)
    gold.rebuild_gold(lake)
    return gold.read_gold(lake)


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed stories to the archive's counts; return each count before and after."""
    running = gold.RunningCounts(Lake.scratch(spark))
    sources = read_input(spark, data_dir, "source_catalogue")
    running.add(read_input(spark, data_dir, "story_archive"), sources, "archive")
    counts_before = running.counts.read()
    running.add(
        story_records(read_input(spark, data_dir, "story_responses")), sources, "landed"
    )
    return compare_counts(counts_before, running.counts.read()).select(
        "source_name",
        col("count_earlier").alias("count_before"),
        col("count_change").alias("count_added"),
        col("count_later").alias("story_count"),
    )


# Merges


def story_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed stories into `latest_stories`; return it with each row's merge action."""
    lake = Lake.scratch(spark)
    responses = read_input(spark, data_dir, "story_responses")
    archive = with_publication_day(read_input(spark, data_dir, "story_archive"))
    merges.upsert_stories(lake, archive)

    def merge(parsed_df: DataFrame) -> DataFrame:
        return merges.upsert_stories(lake, story_records(parsed_df))

    actions = load_with_quarantine(
        lake.rejected_stories, responses, STORY_WITH_EXTRA_KEYS, merge
    )
    return merges.with_merge_actions(
        merges.latest_stories(lake).read(), actions, "uuid"
    ).select("uuid", "title", "description", "url", "extracted_at", "action")


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a possibly incomplete reload into the catalogue; return it with the merge actions."""
    lake = Lake.scratch(spark)
    table = merges.known_sources(lake)
    table.publish(read_input(spark, data_dir, "source_catalogue"))
    actions = merges.upsert_sources(
        lake, read_input(spark, data_dir, "source_responses")
    )
    merged_df = merges.with_merge_actions(table.read(), actions, "source_id")
    return lists_as_json(merged_df, "categories").select(*SOURCE.names, "action")


def schema_merge_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the partner feed to the archive with schema evolution; return column completeness."""
    archive = read_input(spark, data_dir, "story_archive")
    partner_df = read_input(spark, data_dir, "partner_stories")
    table = AppendTable(Lake.scratch(spark), "bronze/all_feeds/top_stories")
    table.append(archive)
    table.append(partner_df)
    name = col("column_name")
    origin = (
        when(~name.isin(partner_df.columns), "stored")
        .when(~name.isin(archive.columns), "added")
        .otherwise("both")
    )
    # An empty partner feed does not evolve the schema, but its columns are still reported.
    counts = count_nulls_by_column(union_all([table.read(), partner_df.limit(0)]))
    return counts.select(name, origin.alias("origin"), "filled_rows", "null_rows")


def multi_feed_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the main and partner feeds into one table; return each story's first delivery."""
    feeds = {
        "main": (read_input(spark, data_dir, "story_archive"), DELIVERY_KEY),
        "partner": (read_input(spark, data_dir, "partner_stories"), ["delivery_id"]),
    }
    merged_df = exports.write_merged_feeds(Lake.scratch(spark), feeds).read()
    return merged_df.select(
        "uuid",
        "feed",
        "extracted_at",
        "title",
        "url",
        "source",
        "word_count",
        "rights.paywalled",
        "feed_count",
    )


# Storage layouts


def legacy_lake_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a string-only legacy lake to current types and UTC dates; return its main columns."""
    legacy_df = read_input(spark, data_dir, "legacy_stories")
    migrated_df = exports.migrate_legacy_stories(Lake.scratch(spark), legacy_df).read()
    return lists_as_json(migrated_df, "categories").select(
        "uuid",
        "title",
        "description",
        "url",
        "source",
        "categories",
        "relevance_score",
        "extracted_at",
        *EDITION_KEY,
        "published_ts",
        "stored_date",
        "published_date",
        "day_moved",
    )


def text_storage_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the partner feed with timestamps and complex types as strings; return the table."""
    partner_df = read_input(spark, data_dir, "partner_stories")
    return exports.export_as_text(
        Lake.scratch(spark), partner_df, "partner_stories"
    ).read()


def hourly_partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive partitioned by publication date and hour; return partition statistics."""
    table = exports.write_hourly_partitions(
        Lake.scratch(spark), read_input(spark, data_dir, "story_archive")
    )
    return (
        table.read()
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("row_count"),
            count_distinct("uuid").alias("story_count"),
            F.min("published_ts").alias("first_published"),
            F.max("published_ts").alias("last_published"),
        )
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Append the archive by day and compact small files; return daily row and file counts."""
    lake = Lake.scratch(spark)
    archive = with_publication_day(read_input(spark, data_dir, "story_archive"))
    bronze.append_by_extraction_day(lake, archive, "archive")
    table = lake.bronze_stories
    date_col = "published_date"
    files_before = materialize(
        files_per_day(table).select(date_col, col("files").alias("files_before"))
    )
    compact_days(table, target_bytes)
    counts = (
        table.read()
        .groupBy(date_col)
        .agg(
            count("*").alias("row_count"),
            count_distinct("uuid").alias("story_count"),
            count_distinct(extracted_date()).alias("batch_count"),
        )
    )
    files_after = files_per_day(table).toDF(date_col, "files_after", "bytes_after")
    return null_safe_join(
        null_safe_join(counts, files_before, [date_col]), files_after, [date_col]
    )


def date_range_read(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 17),
    last_day: date = date(2025, 3, 23),
) -> DataFrame:
    """Partition the archive by publication date and read a date range with partition pruning."""
    lake = Lake.scratch(spark)
    bronze.import_stories(lake, read_input(spark, data_dir, "story_archive"))
    return bronze.read_stories_published_between(lake, first_day, last_day).select(
        "uuid", "title", "url", *DELIVERY_KEY, "published_ts", "published_date"
    )


def sources_by_category_read(
    spark: SparkSession, data_dir: str, category: str = "markets"
) -> DataFrame:
    """Partition the catalogue by category list and read one category with partition pruning."""
    lake = Lake.scratch(spark)
    catalogue.store_catalogue(lake, read_input(spark, data_dir, "source_catalogue"))
    sources = catalogue.read_sources_in_category(lake, category)
    return lists_as_json(sources, "categories").select(*SOURCE.names)


def _read_landed_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return (
        read_input(spark, data_dir, "story_responses"),
        read_input(spark, data_dir, "source_responses"),
    )


def _build_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    archive = with_publication_day(read_input(spark, data_dir, "story_archive"))
    silver.write_silver(lake, archive, read_input(spark, data_dir, "source_catalogue"))
    return lake


def _count_rows_per_day(stories: DataFrame, name: str) -> DataFrame:
    return stories.groupBy("published_date").agg(count("*").alias(name))


def _join_daily_counts(*daily_counts: DataFrame) -> DataFrame:
    """Combine `_count_rows_per_day` results by date, filling missing counts with 0."""
    combined_df = union_all(daily_counts).fillna(0)
    totals = [
        F.sum(name).alias(name) for name in combined_df.drop("published_date").columns
    ]
    return combined_df.groupBy("published_date").agg(*totals)
