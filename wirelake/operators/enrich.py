"""Story cleaning and enrichment from the source catalogue.

The catalogue grows with the data, so no join here forces a broadcast. Spark broadcasts it while
it is under the session's broadcast threshold. Above that it uses a shuffle join, and adaptive query
execution (AQE) splits the skewed partitions of hot domains. When only counts are needed, stories
are pre-aggregated by domain, which removes the skew from the join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from wirelake.functions.stories import (
    SHORT_TITLE_LENGTH,
    is_short_title,
    published_time,
    source_domain,
)
from wirelake.functions.times import utc_date
from wirelake.operators.frames import require_columns

# Placeholder values that downstream consumers of silver and gold already filter on.
NO_DESCRIPTION = "Sin descripción"
UNKNOWN_SOURCE = "Fuente Desconocida"

REQUIRED_STORY_COLUMNS = ("uuid", "title", "description", "url")
REQUIRED_SOURCE_COLUMNS = ("source_id", "domain")


class MatchBy(Enum):
    """Join keys, as a (story column, catalogue column) pair."""

    DOMAIN = ("source_domain", "source_name")
    SOURCE_ID = ("story_source_id", "source_id")


@dataclass(frozen=True)
class EnrichmentRules:
    """Settings for building silver from deduplicated stories and labelling unmatched ones in gold.

    `extra_steps` are custom transformations applied to silver after the built-in ones.
    """

    short_title_length: int = SHORT_TITLE_LENGTH
    missing_description: str = NO_DESCRIPTION
    unknown_source: str = UNKNOWN_SOURCE
    match_by: MatchBy = MatchBy.DOMAIN
    extra_steps: Sequence[Callable[[DataFrame], DataFrame]] = ()


DEFAULT_ENRICHMENT_RULES = EnrichmentRules()


def with_publication_day(stories: DataFrame) -> DataFrame:
    """Add `published_ts` and its UTC date `published_date`; both are null for undated stories."""
    with_timestamp = stories.withColumn("published_ts", published_time(stories.columns))
    return with_timestamp.withColumn("published_date", utc_date("published_ts"))


def clean_stories(
    stories: DataFrame, rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES
) -> DataFrame:
    """Flag short titles, fill missing descriptions and derive `source_domain`.

    Renames the feed's `source` to `story_source_id`, as distinct from the catalogue's `source_id`.
    """
    require_columns(stories, REQUIRED_STORY_COLUMNS, "stories")
    return stories.withColumnRenamed("source", "story_source_id").withColumns(
        {
            "description": coalesce("description", lit(rules.missing_description)),
            "is_short_title": is_short_title(rules.short_title_length),
            "source_domain": source_domain(),
        }
    )


def attach_sources(
    stories: DataFrame, catalogue: DataFrame, match_by: MatchBy = MatchBy.DOMAIN
) -> DataFrame:
    """Left join the catalogue for `source_id`, `source_name` and, if present, `source_categories`.

    A story appears once per matching catalogue row, or once with nulls if there is none. Join keys
    are compared exactly, and nulls never match.
    """
    story_key, source_key = match_by.value
    return stories.join(
        select_source_columns(catalogue), col(story_key) == col(source_key), "left"
    )


def select_source_columns(catalogue: DataFrame) -> DataFrame:
    """Select the catalogue columns used in silver and rename them to match its schema."""
    require_columns(catalogue, REQUIRED_SOURCE_COLUMNS, "the catalogue")
    aliases = {
        "source_id": "source_id",
        "domain": "source_name",
        "categories": "source_categories",
    }
    return catalogue.select(
        *[
            col(old).alias(new)
            for old, new in aliases.items()
            if old in catalogue.columns
        ]
    )


def enrich_stories(
    stories: DataFrame,
    catalogue: DataFrame,
    rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES,
    join_fn: Callable[[DataFrame, DataFrame, MatchBy], DataFrame] = attach_sources,
) -> DataFrame:
    """Build silver rows from stories that are already deduplicated.

    `join_fn` may use another join strategy, but must return the same rows as `attach_sources`.
    """
    enriched = join_fn(clean_stories(stories, rules), catalogue, rules.match_by)
    for step in rules.extra_steps:
        enriched = enriched.transform(step)
    return enriched


def count_listings_by_domain(catalogue: DataFrame) -> DataFrame:
    """Count catalogue rows per non-null `source_domain` as `listings`."""
    with_domain = catalogue.filter(isnotnull("domain"))
    return with_domain.groupBy(col("domain").alias("source_domain")).agg(
        count("*").alias("listings")
    )


def with_listing_counts(by_domain: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add `is_listed` and `copies`, the domain's join fan-out in silver rows per story."""
    joined = by_domain.join(
        count_listings_by_domain(catalogue), "source_domain", "left"
    )
    new_columns = {
        "is_listed": isnotnull("listings"),
        "copies": coalesce("listings", lit(1)),
    }
    return joined.withColumns(new_columns).drop("listings")


def reported_source_name() -> Column:
    """Return the domain if listed, else `UNKNOWN_SOURCE`. Use after `with_listing_counts`."""
    source_name = when(col("is_listed"), col("source_domain")).otherwise(UNKNOWN_SOURCE)
    return source_name.alias("source_name")
