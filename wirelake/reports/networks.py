"""Graph reports on stories and sources, using connected components and PageRank."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    min_by,
    nullif,
    struct,
    when,
)

from wirelake.functions.text import is_blank
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import deduplicate_stories
from wirelake.operators.frames import union_all
from wirelake.operators.graph import connected_components, page_rank
from wirelake.operators.joins import skew_lookup_join
from wirelake.schemas import ARRIVAL_ORDER


def article_groups(*feeds: DataFrame) -> DataFrame:
    """Assign each uuid to an article group: the connected component formed by shared URLs."""
    story_urls = union_all(
        feed.filter(col("uuid") != "").select("uuid", _null_if_empty("url"))
        for feed in feeds
    )
    return connected_components(story_urls, "uuid", "url").withColumnRenamed(
        "group", "group_uuid"
    )


def source_families(listings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Assign each source id to a family: the connected component formed by shared domains."""
    domains = listings.filter(isnotnull("source_id")).select(
        "source_id", _null_if_empty("domain")
    )
    components = connected_components(domains, "source_id", "domain")
    families = materialize(components.toDF("source_id", "family_id", "family_size"))
    stories = deduplicate_stories(deliveries, col("source").alias("source_id"))
    totals = (
        families.join(stories.groupBy("source_id").count(), "source_id")
        .groupBy("family_id")
        .agg(F.sum("count").alias("family_stories"))
    )
    with_totals = skew_lookup_join(families, totals, "family_id").fillna(0)
    return with_totals.select(*families.columns, "family_stories")


def headline_influence(deliveries: DataFrame) -> DataFrame:
    """Compute each source's PageRank in the headline reuse graph.

    The first story to arrive with a title is the original. Each later one from another source adds
    an edge to the original's source. Stories are aggregated by title and source before any join.
    """
    stories = deduplicate_stories(deliveries, "source", "title").filter(
        isnotnull("source")
    )
    by_title_and_source = materialize(
        stories.groupBy(
            when(~is_blank("title"), col("title")).alias("title"),
            col("source").alias("node"),
        ).agg(
            F.min(struct(*ARRIVAL_ORDER)).alias("arrival"), count("*").alias("stories")
        )
    )
    with_title = by_title_and_source.filter(isnotnull("title"))
    originals = (
        with_title.groupBy("title")
        .agg(min_by("node", "arrival").alias("target"), count("*").alias("sources"))
        .filter(col("sources") > 1)
    )
    edges = materialize(
        skew_lookup_join(with_title, originals, "title", "inner")
        .filter(col("node") != col("target"))
        .groupBy("node", "target")
        .agg(F.sum("stories").alias("weight"))
    )
    copies = edges.groupBy(col("target").alias("node")).agg(
        F.sum("weight").alias("times_copied")
    )
    return (
        page_rank(by_title_and_source.select("node").distinct(), edges)
        .join(copies, "node", "left")
        .fillna(0, "times_copied")
        .select(
            col("node").alias("source"), "times_copied", col("score").alias("influence")
        )
    )


def _null_if_empty(col_name: str) -> Column:
    return nullif(col_name, lit("")).alias(col_name)
