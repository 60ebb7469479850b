"""Approximate metrics that use bounded-size sketches to avoid large shuffles."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    nullif,
    percentile_approx,
    sequence,
    spark_partition_id,
    unix_seconds,
    when,
)

from wirelake.functions.stories import extracted_date, published_time, source_domain
from wirelake.operators.dedup import deduplicate_stories
from wirelake.schemas import EDITION_KEY

# 2**15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_PRECISION = 15
# Quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Pre-merge sketches in this many groups so that no single task receives one per input split.
_MERGE_GROUPS = 256


def daily_sketches(deliveries: DataFrame) -> DataFrame:
    """Return exact row counts and HyperLogLog sketches of uuids and sources per extraction day."""

    def build_sketch(col_name: str) -> Column:
        # HLL sketches ignore empty strings, so prefix every value to make sure they are counted.
        return hll_sketch_agg(concat(lit("="), col_name), _HLL_PRECISION)

    partial_sketches = deliveries.groupBy(extracted_date(), _merge_group()).agg(
        count("*").alias("row_count"),
        build_sketch("uuid").alias("stories"),
        build_sketch("source").alias("sources"),
    )
    return partial_sketches.groupBy("extracted_date").agg(
        F.sum("row_count").alias("row_count"),
        hll_union_agg("stories").alias("stories"),
        hll_union_agg("sources").alias("sources"),
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stories and sources per day and trailing week from `daily_sketches`."""
    is_same_day = col("days_later") == 0

    def estimate(sketch: Column) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch))

    sketch_cols = ("stories", "sources")
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("extracted_date", "days_later").alias("extracted_date"))
        .agg(
            F.sum(when(is_same_day, col("row_count"))).alias("row_count"),
            *[
                estimate(when(is_same_day, col(c))).alias(f"{c}_1d")
                for c in sketch_cols
            ],
            *[estimate(col(c)).alias(f"{c}_7d") for c in sketch_cols],
        )
        .filter(isnotnull("row_count"))
    )


def lag_quantiles(deliveries: DataFrame) -> DataFrame:
    """Estimate lag percentiles per edition, in seconds from publication to first extraction."""
    lag = unix_seconds("extracted_at") - unix_seconds(published_time())
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        deduplicate_stories(deliveries, *EDITION_KEY, lag.alias("lag"))
        .filter(isnotnull("lag"))
        .groupBy(*EDITION_KEY)
        .agg(
            count("*").alias("story_count"),
            *[quantiles[i].alias(f"lag_p{p}") for i, p in enumerate(percentiles)],
        )
    )


def heavy_hitter_domains(deliveries: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find domains with at least `min_share` of the rows that have a domain, in a single pass.

    The frequent-items sketch is sized to keep its error below `min_share / 4`, so every qualifying
    domain is returned and none with a share below `min_share / 2` is.
    """
    max_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = (
        deliveries.select(source_domain())
        .withColumn("source_domain", nullif("source_domain", lit("")))
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(source_domain, {max_tracked})").alias(
                "sketch"
            ),
            count("source_domain").alias("rows"),
        )
    )
    # Group by a constant to handle empty input: combining zero sketches raises an error.
    merged = partial_sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_domains = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        top_domains.alias("source_domain", "row_estimate"), "total_rows"
    ).filter(
        isnotnull("source_domain")
        & (col("row_estimate") >= 0.75 * min_share * col("total_rows"))
    )


def _merge_group() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
