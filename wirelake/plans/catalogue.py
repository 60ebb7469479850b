"""Read and write the source catalogue, partitioned by category list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    from_json,
    length,
    lit,
    regexp_count,
    sha2,
    to_json,
    when,
)

from wirelake.lake import Lake, Table
from wirelake.lake.layout import CATEGORY_LIST
from wirelake.operators.frames import empty_frame
from wirelake.schemas import LISTED_SOURCE, TEXT_LIST

# File systems allow 255 bytes per name, and Spark escapes punctuation to three bytes per character.
_MAX_PARTITION_VALUE_LENGTH = 220
_DIGEST_PREFIX = "sha256-"


def store_catalogue(lake: Lake, sources: DataFrame) -> int:
    """Overwrite the catalogue, removing all old partitions. Empty input leaves it unchanged.

    Each row is stored once, in the partition for its full category list. A catalogue without a
    `categories` column is written unpartitioned.
    """
    if "categories" not in sources.columns:
        return Table(lake, lake.bronze_sources.path).overwrite(sources)
    return lake.bronze_sources.overwrite(
        sources.withColumn(CATEGORY_LIST, _category_partition_value())
    )


def read_catalogue(lake: Lake) -> DataFrame:
    """Return the stored catalogue, or an empty DataFrame if none has been loaded."""
    if not lake.bronze_sources.exists():
        return empty_frame(lake.spark, LISTED_SOURCE)
    return lake.bronze_sources.read().drop(CATEGORY_LIST)


def read_sources_in_category(lake: Lake, category: str) -> DataFrame:
    """Read the sources whose categories include an exact match for `category`.

    Non-matching partitions are pruned, except those whose long category list is stored as a hash.
    """
    partition_value = col(CATEGORY_LIST)
    partition_filter = partition_value.startswith(_DIGEST_PREFIX) | array_contains(
        from_json(partition_value, TEXT_LIST), category
    )
    candidates = lake.bronze_sources.read().filter(partition_filter)
    return candidates.filter(array_contains("categories", category)).drop(CATEGORY_LIST)


def _category_partition_value() -> Column:
    """Encode the category list as ASCII JSON for portable paths, or as a hash if it is too long."""
    json_value = to_json("categories", {"writeNonAsciiCharacterAsCodePoint": "true"})
    escaped_length = length(json_value) + 2 * regexp_count(json_value, lit(r"\W"))
    digest = concat(lit(_DIGEST_PREFIX), sha2(json_value, 256))
    return when(escaped_length <= _MAX_PARTITION_VALUE_LENGTH, json_value).otherwise(
        digest
    )
