"""Story counts per source for the gold table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wirelake.operators.enrich import (
    UNKNOWN_SOURCE,
    reported_source_name,
    with_listing_counts,
)


def count_by_source(
    silver: DataFrame, unknown_source: str = UNKNOWN_SOURCE
) -> DataFrame:
    """Count silver rows with a uuid per `source_name`, using `unknown_source` if unmatched."""
    source_name = coalesce("source_name", lit(unknown_source)).alias("source_name")
    return silver.groupBy(source_name).agg(count("uuid").alias("story_count"))


def count_by_domain(stories: DataFrame, *other_keys: str) -> DataFrame:
    """Count stories with a non-null uuid by `source_domain` and `other_keys`."""
    return stories.groupBy("source_domain", *other_keys).agg(
        count("uuid").alias("story_count")
    )


def domain_counts_to_sources(
    domain_counts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the result of `count_by_source` from domain counts, without building silver rows.

    A domain listed twice counts twice. Its count is multiplied rather than fanned out by the join.
    """
    return (
        with_listing_counts(domain_counts, catalogue)
        .groupBy(reported_source_name())
        .agg(F.sum(col("story_count") * col("copies")).alias("story_count"))
    )


def compare_counts(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compare two gold snapshots, returning `count_earlier`, `count_later` and `count_change`."""
    joined = earlier.withColumnRenamed("story_count", "count_earlier").join(
        later.withColumnRenamed("story_count", "count_later"), "source_name", "full"
    )
    return joined.fillna(0).withColumn(
        "count_change", col("count_later") - col("count_earlier")
    )
