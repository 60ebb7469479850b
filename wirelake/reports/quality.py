"""Data quality reports for profiling the feed and reconciling the lake's layers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from wirelake.functions.stories import extracted_date, published_date, source_domain
from wirelake.functions.urls import normalize_domain
from wirelake.operators.counts import count_by_domain
from wirelake.operators.dedup import deduplicate_stories, first_deliveries
from wirelake.operators.enrich import count_listings_by_domain, with_listing_counts
from wirelake.operators.joins import null_safe_join, skew_lookup_join
from wirelake.schemas import DELIVERY_KEY, EDITION_KEY, STORY
from wirelake.sources.discovery import explode_record_fields


def profile_record_fields(
    responses: DataFrame, expected_schema: StructType = STORY
) -> DataFrame:
    """Return counts and first/last seen times per field and JSON type in successful responses.

    `is_new` flags fields that are not in `expected_schema`. `has_conflict` flags fields seen with
    more than one non-null type.
    """
    by_field_and_type = explode_record_fields(responses).groupBy(
        "field_name", "json_type"
    )
    field_stats = by_field_and_type.agg(
        count("*").alias("record_count"),
        F.min("extracted_at").alias("first_seen"),
        F.max("extracted_at").alias("last_seen"),
    )
    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("field_name")
    )
    return field_stats.withColumns(
        {
            "is_new": ~col("field_name").isin(expected_schema.names),
            "has_conflict": type_count > 1,
        }
    )


def duplicates_by_day(deliveries: DataFrame) -> DataFrame:
    """Count rows kept and removed by deduplication, and exact duplicates, per extraction day."""
    input_counts = (
        deliveries.groupBy(extracted_date(), *DELIVERY_KEY)
        .count()
        .groupBy("extracted_date")
        .agg(
            F.sum("count").alias("rows_in"),
            F.sum(col("count") - 1).alias("identical_copies"),
        )
    )
    deduplicated_counts = (
        deliveries.groupBy("uuid")
        .agg(F.min("extracted_at").alias("extracted_at"))
        .groupBy(extracted_date())
        .agg(count("*").alias("rows_kept"))
    )
    rows_removed = (col("rows_in") - col("rows_kept")).alias("duplicates_removed")
    joined = input_counts.join(deduplicated_counts, "extracted_date", "left").fillna(0)
    return joined.select(
        "extracted_date", "rows_in", "rows_kept", rows_removed, "identical_copies"
    )


def reconcile_layers(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Reconcile row counts across bronze, silver and gold per publication day.

    `bronze_rows - duplicates_removed + fanout_rows = silver_rows`. Of the silver rows,
    `unmatched_rows` have no matching source, and `counted_rows` have a uuid and so count in gold.
    """
    bronze = deliveries.groupBy(published_date()).agg(count("*").alias("bronze_rows"))
    by_domain = (
        first_deliveries(deliveries, published_date(), source_domain())
        .groupBy("published_date", "source_domain")
        .agg(count("*").alias("kept"), count("uuid").alias("with_uuid"))
    )
    deduplicated_count = col("kept")
    fanout_factor = col("copies")
    silver = (
        with_listing_counts(by_domain, catalogue)
        .groupBy("published_date")
        .agg(
            F.sum(deduplicated_count).alias("kept"),
            F.sum(deduplicated_count * fanout_factor).alias("silver_rows"),
            F.sum(when(~col("is_listed"), deduplicated_count)).alias("unmatched_rows"),
            F.sum(col("with_uuid") * fanout_factor).alias("counted_rows"),
        )
    )
    layer_counts = null_safe_join(bronze, silver, ["published_date"], "left").fillna(0)
    return layer_counts.select(
        "published_date",
        "bronze_rows",
        (col("bronze_rows") - deduplicated_count).alias("duplicates_removed"),
        (col("silver_rows") - deduplicated_count).alias("fanout_rows"),
        "silver_rows",
        "unmatched_rows",
        "counted_rows",
    )


def unlisted_domains(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return story domains missing from the catalogue, suggesting matches by normalized domain."""
    catalogue_domains = count_listings_by_domain(catalogue)
    unmatched = (
        deduplicate_stories(deliveries, source_domain())
        .groupBy("source_domain")
        .agg(count("*").alias("story_count"), F.min("extracted_at").alias("first_seen"))
        .join(catalogue_domains, "source_domain", "left_anti")
        .withColumn("plain", normalize_domain("source_domain"))
    )
    suggestions = (
        catalogue_domains.groupBy(normalize_domain("source_domain").alias("plain"))
        .agg(F.min("source_domain").alias("suggested_domain"))
        .filter(col("plain") != "")
    )
    return skew_lookup_join(unmatched, suggestions, "plain").drop("plain")


def duplicate_listings(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return domains with multiple catalogue rows, and the extra silver rows from join fan-out."""
    duplicate_domains = (
        catalogue.filter(isnotnull("domain"))
        .groupBy("domain")
        .agg(
            count("*").alias("catalogue_rows"),
            count_distinct("source_id").alias("source_ids"),
        )
        .filter(col("catalogue_rows") > 1)
    )
    story_counts = (
        first_deliveries(deliveries, source_domain())
        .groupBy(col("source_domain").alias("domain"))
        .agg(count("*").alias("story_count"))
    )
    joined = duplicate_domains.join(story_counts, "domain", "left").fillna(0)
    return joined.withColumn(
        "extra_rows", col("story_count") * (col("catalogue_rows") - 1)
    )


def compare_match_keys(deliveries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count stories per feed source that match the catalogue by domain, id, both or neither.

    When both join keys match, the outcome is `agree` if a single catalogue row has both, and
    `conflict` otherwise.
    """
    lookup = catalogue.select(
        col("domain").alias("source_domain"), col("source_id").alias("source")
    )

    def flag_keys(flag_col: str, *keys: str) -> DataFrame:
        return lookup.select(*keys).distinct().withColumn(flag_col, lit(True))

    counts = count_by_domain(
        deduplicate_stories(deliveries, source_domain(), "source"), "source"
    )
    counts = counts.join(
        flag_keys("both", "source_domain", "source"), lookup.columns, "left"
    )
    counts = skew_lookup_join(
        counts, flag_keys("by_domain", "source_domain"), "source_domain"
    )
    counts = skew_lookup_join(counts, flag_keys("by_id", "source"), "source")
    outcome = (
        when(col("both"), "agree")
        .when(col("by_domain") & col("by_id"), "conflict")
        .when(col("by_domain"), "domain_only")
        .when(col("by_id"), "id_only")
        .otherwise("neither")
    )
    by_outcome = counts.groupBy("source", outcome.alias("outcome"))
    return by_outcome.agg(F.sum("story_count").alias("story_count"))


def arrival_delays(deliveries: DataFrame) -> DataFrame:
    """Count stories per edition by the number of days from publication to first extraction.

    `covered_share` is the cumulative share of stories with a publication date that a refresh with
    a lookback of `days_late` days would cover.
    """
    days_late = datediff(extracted_date(), published_date()).alias("days_late")
    counts = (
        deduplicate_stories(deliveries, *EDITION_KEY, days_late)
        .groupBy(*EDITION_KEY, "days_late")
        .agg(count("*").alias("story_count"))
    )
    window = Window.partitionBy(*EDITION_KEY)
    num_dated = F.sum(when(isnotnull("days_late"), col("story_count")))
    share = num_dated.over(
        window.orderBy(asc_nulls_first("days_late"))
    ) / num_dated.over(window)
    return counts.withColumn("covered_share", share)
