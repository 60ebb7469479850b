"""Per-source reports. Each story is counted once, even if its domain has multiple listings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    get,
    grouping_id,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    nvl2,
    percentile,
    struct,
    unix_date,
    when,
)

from wirelake.functions.stories import (
    SHORT_TITLE_LENGTH,
    category_set,
    is_description_missing,
    published_date,
    source_domain,
)
from wirelake.functions.times import utc_date
from wirelake.lake.scratch import materialize
from wirelake.operators.counts import count_by_domain
from wirelake.operators.dedup import deduplicate_stories, top_n_per_key
from wirelake.operators.enrich import (
    count_listings_by_domain,
    reported_source_name,
    with_listing_counts,
)
from wirelake.operators.joins import null_safe_join, skew_lookup_join


def daily_counts(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count dated stories by source and publication date, with a 7-day total and daily share."""
    stories = deduplicate_stories(deliveries, source_domain(), published_date())
    domain_counts = count_by_domain(
        stories.filter(isnotnull("published_date")), "published_date"
    )
    counts = (
        with_listing_counts(domain_counts, catalogue)
        .groupBy(reported_source_name(), "published_date")
        .agg(F.sum("story_count").alias("story_count"))
    )
    totals = counts.groupBy("published_date").agg(
        F.sum("story_count").alias("day_total")
    )
    window = Window.partitionBy("source_name").orderBy(unix_date("published_date"))
    rolling_counts = counts.withColumn(
        "count_7d", F.sum("story_count").over(window.rangeBetween(-6, 0))
    )
    return skew_lookup_join(rolling_counts, totals, "published_date").select(
        "source_name",
        "published_date",
        "story_count",
        "count_7d",
        (col("story_count") / col("day_total")).alias("day_share"),
    )


def top_by_locale(
    deliveries: DataFrame, catalogue: DataFrame, limit: int = 10
) -> DataFrame:
    """Return each locale's top listed domains by story count, with their share of its total."""
    counts = count_by_domain(
        deduplicate_stories(deliveries, source_domain(), "locale"), "locale"
    )
    counts = materialize(counts)
    totals = counts.groupBy("locale").agg(F.sum("story_count").alias("locale_total"))
    listed_counts = counts.join(
        count_listings_by_domain(catalogue), "source_domain", "left_semi"
    )
    top_domains = top_n_per_key(
        listed_counts,
        ["locale"],
        [desc("story_count"), "source_domain"],
        limit,
        "source_rank",
    )
    return null_safe_join(top_domains, totals, ["locale"]).select(
        "locale",
        "source_rank",
        col("source_domain").alias("source_name"),
        "story_count",
        (col("story_count") / col("locale_total")).alias("locale_share"),
    )


def catalogue_coverage(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute story count, listed domain count and match rate over a locale and language cube."""
    stories = deduplicate_stories(deliveries, source_domain(), "locale", "language")
    counts = with_listing_counts(
        count_by_domain(stories, "locale", "language"), catalogue
    )
    is_listed = col("is_listed")
    matched_count = F.sum(when(is_listed, col("story_count")).otherwise(0))
    level = get(lit(["both", "locale", "language", "total"]), grouping_id().cast("int"))
    return (
        counts.cube("locale", "language")
        .agg(
            level.alias("level"),
            F.sum("story_count").alias("story_count"),
            count_distinct(when(is_listed, col("source_domain"))).alias("source_count"),
            (matched_count / F.sum("story_count")).alias("matched_share"),
        )
        .select(
            "level",
            "locale",
            "language",
            "story_count",
            "source_count",
            "matched_share",
        )
    )


def headline_profiles(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute short-title rate, missing-description rate and median title length per source.

    The median is exact. It is computed from a histogram with one row per title length, regardless
    of how many stories a source has.
    """
    title_length = col("length")
    frequency = col("stories")
    histogram = (
        deduplicate_stories(
            deliveries,
            source_domain(),
            length("title").alias("length"),
            is_description_missing(),
        )
        .groupBy("source_domain", title_length)
        .agg(
            count("*").alias("stories"),
            count_if("lacks_description").alias("undescribed"),
        )
    )
    short_title_count = F.sum(
        when(title_length < SHORT_TITLE_LENGTH, frequency).otherwise(0)
    )
    return (
        with_listing_counts(histogram, catalogue)
        .groupBy(reported_source_name())
        .agg(
            F.sum(frequency).alias("story_count"),
            (short_title_count / F.sum(frequency)).alias("short_title_share"),
            (F.sum("undescribed") / F.sum(frequency)).alias("no_description_share"),
            percentile(title_length, 0.5, frequency).alias("median_title_length"),
        )
    )


def declared_category_fit(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count each listed domain's categorised stories that match one of its declared categories.

    `top_undeclared` is the most frequent story category that the domain does not declare.
    """
    declared = catalogue.select(
        col("domain").alias("source_domain"), explode(category_set()).alias("category")
    )
    stories = deduplicate_stories(deliveries, source_domain(), category_set())
    category_counts = materialize(
        count_by_domain(stories, "categories")
        .join(count_listings_by_domain(catalogue), "source_domain", "left_semi")
        .withColumn("category", explode("categories"))
        .join(
            declared.distinct().withColumn("declared", lit(True)),
            declared.columns,
            "left",
        )
    )
    match_counts = (
        category_counts.groupBy("source_domain", "categories", "story_count")
        .agg(F.max("declared").alias("agrees"))
        .groupBy("source_domain")
        .agg(
            F.sum("story_count").alias("story_count"),
            F.sum(nvl2("agrees", "story_count", lit(0))).alias("agreeing_count"),
        )
    )
    top_undeclared = (
        category_counts.filter(isnull("declared"))
        .groupBy("source_domain", "category")
        .agg(F.sum("story_count").alias("stories"))
        .groupBy("source_domain")
        .agg(
            min_by("category", struct(-col("stories"), "category")).alias(
                "top_undeclared"
            )
        )
    )
    report = match_counts.join(top_undeclared, "source_domain", "left")
    return report.withColumnRenamed("source_domain", "source_name")


def inactive_domains(
    deliveries: DataFrame, catalogue: DataFrame, min_days: int = 14
) -> DataFrame:
    """Find listed domains with no stories, or none new within `min_days` of the last extraction."""
    last_extraction_date = deliveries.select(utc_date(F.max("extracted_at"))).scalar()
    activity = (
        deduplicate_stories(deliveries, source_domain())
        .groupBy("source_domain")
        .agg(
            count("*").alias("story_count"),
            utc_date(F.max("extracted_at")).alias("last_story_date"),
        )
    )
    return (
        count_listings_by_domain(catalogue)
        .join(activity, "source_domain", "left")
        .select(
            col("source_domain").alias("domain"),
            coalesce("story_count", lit(0)).alias("story_count"),
            "last_story_date",
            datediff(last_extraction_date, "last_story_date").alias("days_silent"),
        )
        .filter(coalesce(col("days_silent") >= min_days, lit(True)))
    )
