"""Column expressions for derived story attributes."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    lower,
    sort_array,
    split,
    transform,
    trim,
)

from wirelake.functions.times import parse_iso_time, utc_date
from wirelake.functions.urls import url_domain

SHORT_TITLE_LENGTH = 50
# The feed has used both field names for the publication time. The first takes precedence.
PUBLICATION_FIELDS = ("published_on", "published_at")


def published_text(available_columns: Collection[str] = PUBLICATION_FIELDS) -> Column:
    """Return the raw publication time, coalescing the publication fields in `available_columns`."""
    publication_columns = [
        name for name in PUBLICATION_FIELDS if name in available_columns
    ]
    return coalesce(*publication_columns, lit(None).cast("string"))


def published_time(available_columns: Collection[str] = PUBLICATION_FIELDS) -> Column:
    """Return the publication timestamp, or null if it is missing or not in ISO format."""
    return parse_iso_time(published_text(available_columns)).alias("published_ts")


def published_date() -> Column:
    """Return the UTC publication date."""
    return utc_date(published_time()).alias("published_date")


def extracted_date() -> Column:
    """Return the UTC extraction date."""
    return utc_date("extracted_at").alias("extracted_date")


def source_domain() -> Column:
    """Return the story's URL domain, used as the join key to the catalogue."""
    return url_domain(col("url")).alias("source_domain")


def is_short_title(max_length: int = SHORT_TITLE_LENGTH) -> Column:
    """Return whether the title has fewer than `max_length` characters, or false if it is null."""
    return coalesce(length("title") < max_length, lit(False)).alias("is_short_title")


def is_description_missing() -> Column:
    """Return whether the description is null. An empty string does not count as missing."""
    return isnull("description").alias("lacks_description")


def category_set() -> Column:
    """Return the sorted, distinct, lowercase categories, or an empty array if there are none."""
    lowercased = transform(
        array_compact("categories"), lambda category: lower(category)
    )
    return coalesce(sort_array(array_distinct(lowercased)), array()).alias("categories")


def keyword_set() -> Column:
    """Split keywords on commas, then trim, lowercase and deduplicate. Empty if there are none."""
    keywords = split(coalesce("keywords", lit("")), ",")
    normalized = transform(keywords, lambda keyword: lower(trim(keyword)))
    return array_distinct(array_remove(normalized, "")).alias("keywords")


def story_text() -> Column:
    """Concatenate a story's title, description, keywords and snippet."""
    return concat_ws(" ", "title", "description", "keywords", "snippet").alias("text")
