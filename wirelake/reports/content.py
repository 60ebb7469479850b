"""Content reports on story categories, keywords and overlap between editions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    trunc,
    unix_date,
    when,
)

from wirelake.functions.stories import (
    category_set,
    extracted_date,
    keyword_set,
    published_date,
    published_time,
    source_domain,
)
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import deduplicate_stories, keep_first, top_n_per_key
from wirelake.operators.joins import skew_lookup_join
from wirelake.schemas import EDITION_KEY


def weekly_categories(deliveries: DataFrame) -> DataFrame:
    """Count stories per publication week and category, with share and week-over-week change.

    Stories without a publication date are excluded. A story counts under each of its categories,
    or under null if it has none, so a week's shares can sum to more than 1.
    """
    week_start = trunc(published_date(), "week").alias("week_start")
    by_category_set = (
        deduplicate_stories(deliveries, week_start, category_set())
        .filter(isnotnull("week_start"))
        .groupBy("week_start", "categories")
        .count()
    )
    # Count only each story's first category so that weekly totals do not double-count stories.
    first_category_count = when(coalesce("place", lit(0)) == 0, col("count"))
    counts = materialize(
        by_category_set.select(
            "*", posexplode_outer("categories").alias("place", "category")
        )
        .groupBy("week_start", "category")
        .agg(
            F.sum("count").alias("story_count"),
            F.sum(first_category_count).alias("leading"),
        )
    )
    totals = counts.groupBy("week_start").agg(F.sum("leading").alias("week_total"))
    window = Window.partitionBy("category").orderBy(unix_date("week_start"))
    prior_week_count = coalesce(
        F.sum("story_count").over(window.rangeBetween(-7, -7)), lit(0)
    )
    return skew_lookup_join(counts, totals, "week_start").select(
        "week_start",
        "category",
        "story_count",
        (col("story_count") / col("week_total")).alias("week_share"),
        (col("story_count") - prior_week_count).alias("count_change"),
    )


def rising_keywords(
    deliveries: DataFrame, limit: int = 10, lookback_days: int = 7, min_stories: int = 2
) -> DataFrame:
    """Return the top keywords per extraction day, ranked by `lift` over the lookback window.

    Lift is `daily count / (prior daily mean + 1)`. The add-one smoothing keeps a new, low-volume
    keyword from outranking one with a real spike.
    """
    mentions = deduplicate_stories(deliveries, "keywords").select(
        extracted_date().alias("story_date"), explode(keyword_set()).alias("keyword")
    )
    window = Window.partitionBy("keyword").orderBy(unix_date("story_date"))
    prior_count = F.sum("story_count").over(window.rangeBetween(-lookback_days, -1))
    scored = (
        mentions.groupBy("story_date", "keyword")
        .agg(count("*").alias("story_count"))
        .withColumn("prior_count", coalesce(prior_count, lit(0)))
        .filter(col("story_count") >= min_stories)
        .withColumn(
            "lift",
            lookback_days * col("story_count") / (col("prior_count") + lookback_days),
        )
    )
    top = top_n_per_key(
        scored, ["story_date"], [desc("lift"), "keyword"], limit, "trend_rank"
    )
    return top.select(
        "story_date", "trend_rank", "keyword", "story_count", "prior_count", "lift"
    )


def category_digest(deliveries: DataFrame, limit: int = 5) -> DataFrame:
    """Return the latest stories per language and category, at most one per domain.

    Stories with no language or domain, or published after their extraction time, are excluded.
    """
    stories = deduplicate_stories(
        deliveries,
        "title",
        lower("language").alias("language"),
        category_set(),
        source_domain(),
        published_time(),
    )
    valid_stories = stories.filter(
        isnotnull("language")
        & (col("source_domain") != "")
        & (col("published_ts") <= col("extracted_at"))
    )
    group_keys = ["language", "category"]
    newest_first = [desc("published_ts"), "uuid"]
    candidates = keep_first(
        valid_stories.withColumn("category", explode("categories")),
        [*group_keys, "source_domain"],
        newest_first,
    )
    return top_n_per_key(
        candidates, group_keys, newest_first, limit, "story_rank"
    ).select(
        *group_keys, "story_rank", "uuid", "title", "source_domain", "published_ts"
    )


def shared_stories(deliveries: DataFrame) -> DataFrame:
    """Return story counts and Jaccard overlap for each pair of editions that share a story.

    Stories are pre-aggregated by the set of editions they appear in, so pairs are generated per
    distinct set rather than per story. Editions come from configuration, so these sets are small.
    """
    by_edition_set = materialize(
        deliveries.filter(isnotnull("uuid"))
        .groupBy("uuid")
        .agg(sort_array(collect_set(concat_ws("-", *EDITION_KEY))).alias("editions"))
        .groupBy("editions")
        .count()
    )
    exploded = by_edition_set.select(
        "*", posexplode("editions").alias("place", "edition_a")
    )
    remaining_editions = F.slice("editions", col("place") + 2, size("editions"))
    pair_counts = (
        exploded.withColumn("edition_b", explode(remaining_editions))
        .groupBy("edition_a", "edition_b")
        .agg(F.sum("count").alias("shared_stories"))
    )
    edition_counts = exploded.groupBy("edition_a").agg(
        F.sum("count").alias("stories_a")
    )
    union_size = col("stories_a") + col("stories_b") - col("shared_stories")
    return (
        pair_counts.join(edition_counts, "edition_a")
        .join(edition_counts.toDF("edition_b", "stories_b"), "edition_b")
        .select("edition_a", "edition_b", "stories_a", "stories_b", "shared_stories")
        .withColumn("overlap", col("shared_stories") / union_size)
    )
