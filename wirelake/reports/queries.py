"""Report entry points. Each takes `(spark, data_dir)` and reads its inputs from `data_dir`."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from wirelake.functions.stories import source_domain
from wirelake.lake import Lake, Table
from wirelake.operators.counts import count_by_domain, domain_counts_to_sources
from wirelake.operators.dedup import first_deliveries
from wirelake.operators.frames import lists_as_json
from wirelake.operators.profile import profile_columns
from wirelake.operators.snapshots import snapshot_as_of
from wirelake.reports import (
    content,
    estimates,
    history,
    networks,
    operations,
    quality,
    sources,
)
from wirelake.schemas import SOURCE
from wirelake.sources.inputs import read_input

# Data quality


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing feed fields and types, flagging new or conflicting ones."""
    return quality.profile_record_fields(read_input(spark, data_dir, "story_responses"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates per day, distinguishing redelivered stories from exact duplicates."""
    return quality.duplicates_by_day(_archive(spark, data_dir))


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, cardinality and min/max statistics for each archive column."""
    return profile_columns(_archive(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts from bronze to gold, accounting for every row removed or added."""
    return quality.reconcile_layers(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


def unmatched_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return domains missing from the catalogue, suggesting matches by normalized domain."""
    return quality.unlisted_domains(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


def catalogue_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extra silver rows caused by join fan-out on each duplicate catalogue domain."""
    return quality.duplicate_listings(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


def join_key_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per source whether a story's URL domain and source id match the same catalogue row."""
    return quality.compare_match_keys(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's cumulative delay distribution in days, for sizing a backfill window."""
    return quality.arrival_delays(_archive(spark, data_dir))


# Operations


def write_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily write counts and row volumes per table, aggregated across lakes."""
    return operations.daily_write_metrics(read_input(spark, data_dir, "write_log"))


def run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each audited run, to identify lakes with unreliable gold tables."""
    return operations.run_statuses(read_input(spark, data_dir, "write_log"))


def write_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely data loss: overwrites with under half the table's recent mean row count."""
    return operations.detect_row_count_drops(read_input(spark, data_dir, "write_log"))


def missed_extractions(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 7),
    last_day: date = date(2025, 4, 13),
) -> DataFrame:
    """Return each edition's days without stories, classified as not requested, failed or empty."""
    responses = read_input(spark, data_dir, "story_responses")
    editions = read_input(spark, data_dir, "feed_editions")
    return operations.days_without_stories(responses, editions, first_day, last_day)


def undelivered_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested pages that failed every attempt, so that they can be refetched."""
    return operations.pages_to_refetch(read_input(spark, data_dir, "story_responses"))


# History


def stories_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 20, tzinfo=UTC),
) -> DataFrame:
    """Return each story and its delivery count as of `moment`, based on extraction time."""
    archive = _archive(spark, data_dir)
    return history.get_stories_as_of(
        archive, moment, "title", "url", "source", "extracted_at"
    )


def catalogue_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 3, 20, tzinfo=UTC),
) -> DataFrame:
    """Return the latest catalogue snapshot at or before `moment`."""
    snapshot = lists_as_json(
        snapshot_as_of(_snapshots(spark, data_dir), moment), "categories"
    )
    return snapshot.select(*SOURCE.names, col("extracted_at").alias("snapshot_at"))


def gold_version_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2025, 3, 15, tzinfo=UTC),
    later: datetime = datetime(2025, 3, 29, tzinfo=UTC),
) -> DataFrame:
    """Compare gold at `earlier` and `later`, reflecting new stories and catalogue changes."""
    archive = _archive(spark, data_dir)
    snapshots = _snapshots(spark, data_dir)
    return history.compare_counts_as_of(archive, snapshots, earlier, later)


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalogue change log by comparing consecutive snapshots."""
    return history.source_changes(_snapshots(spark, data_dir))


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots as a much smaller SCD Type 2 table and return its rows."""
    snapshots = _snapshots(spark, data_dir)
    table = Table(Lake.scratch(spark), "silver/source_history")
    with_source_id = snapshots.filter(isnotnull("source_id"))
    table.overwrite(history.source_history(snapshots), probe=with_source_id)
    return lists_as_json(table.read(), "categories")


def point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stories to the catalogue as of their arrival, so later changes do not affect them."""
    enriched = history.sources_at_arrival(
        _archive(spark, data_dir), _snapshots(spark, data_dir)
    )
    return lists_as_json(enriched, "source_categories")


def story_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a story change log, since silver keeps only the first delivery of each story."""
    return history.revisions(_archive(spark, data_dir))


def top_list_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's streaks of consecutive days in each edition."""
    return history.listing_streaks(_archive(spark, data_dir))


# Sources


def stories_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold counts directly from five bronze columns, without writing any tables."""
    by_domain = count_by_domain(
        first_deliveries(_archive(spark, data_dir), source_domain())
    )
    return domain_counts_to_sources(by_domain, _catalogue(spark, data_dir)).orderBy(
        "source_name"
    )


def daily_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's daily story count, trailing-week count and share of stories."""
    return sources.daily_counts(_archive(spark, data_dir), _catalogue(spark, data_dir))


def top_sources_per_locale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue sources ranked in the top ten for each country."""
    return sources.top_by_locale(_archive(spark, data_dir), _catalogue(spark, data_dir))


def coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the catalogue match rate over a cube of country and language."""
    return sources.catalogue_coverage(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


def headline_profile_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's median title length and how often its text is short."""
    return sources.headline_profiles(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


def category_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogue and story categories per source, reporting the top undeclared category."""
    return sources.declared_category_fit(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


def silent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue domains inactive for at least 14 days, as candidates for removal."""
    return sources.inactive_domains(
        _archive(spark, data_dir), _catalogue(spark, data_dir)
    )


# Content


def category_weekly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly story counts per category, with share and week-over-week change."""
    return content.weekly_categories(_archive(spark, data_dir))


def trending_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten keywords per day, ranked by lift over their recent baseline."""
    return content.rising_keywords(_archive(spark, data_dir))


def latest_stories_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest stories per language and category, at most one per domain."""
    return content.category_digest(_archive(spark, data_dir))


def edition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure overlap between editions as the Jaccard similarity of their stories."""
    return content.shared_stories(_archive(spark, data_dir))


# Estimates


def approx_daily_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HyperLogLog sketches and estimate daily and weekly distinct counts from them."""
    table = Table(Lake.scratch(spark), "gold/daily_sketches")
    archive = _archive(spark, data_dir)
    table.overwrite(estimates.daily_sketches(archive), probe=archive)
    return estimates.estimate_distinct_counts(table.read())


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 lag from publication to first extraction per edition."""
    return estimates.lag_quantiles(_archive(spark, data_dir))


def approx_heavy_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot keys of the catalogue join: domains with at least 1% of rows."""
    return estimates.heavy_hitter_domains(_archive(spark, data_dir))


# Networks


def story_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group uuids that refer to the same article, linked by shared URLs within or across feeds."""
    partner_stories = read_input(spark, data_dir, "partner_stories")
    return networks.article_groups(_archive(spark, data_dir), partner_stories)


def publisher_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group source ids that belong to the same publisher, linked by current or past domains."""
    listings = _snapshots(spark, data_dir).unionByName(_catalogue(spark, data_dir))
    return networks.source_families(listings, _archive(spark, data_dir))


def source_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source's influence using PageRank on the headline reuse graph."""
    return networks.headline_influence(_archive(spark, data_dir))


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "story_archive")


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_catalogue")


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "source_snapshots")
