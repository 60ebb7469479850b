"""Exports of bronze data for downstream consumers, and migrations of externally written tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wirelake.errors import VerificationError
from wirelake.functions.times import utc_hour
from wirelake.lake import Lake, Table
from wirelake.lake.layout import PUBLICATION_PARTITION_COLUMNS
from wirelake.operators.dedup import merge_feeds
from wirelake.operators.enrich import with_publication_day
from wirelake.operators.frames import stringify_columns, union_all
from wirelake.session import run_concurrently
from wirelake.sources.legacy import restore_types


def write_hourly_partitions(lake: Lake, deliveries: DataFrame) -> Table:
    """Write stories partitioned by UTC publication day and hour, both null for undated stories."""
    path = f"bronze/{lake.feed}/top_stories_hourly"
    table = Table(lake, path, [*PUBLICATION_PARTITION_COLUMNS, "published_hour"])
    dated_stories = with_publication_day(deliveries)
    table.overwrite(
        dated_stories.withColumn("published_hour", utc_hour("published_ts"))
    )
    return table


def export_as_text(lake: Lake, df: DataFrame, name: str) -> Table:
    """Export a table for consumers that support only numbers, booleans and non-null strings."""
    table = Table(lake, f"export/{name}")
    table.overwrite(stringify_columns(df))
    return table


def write_merged_feeds(
    lake: Lake, feeds: Mapping[str, tuple[DataFrame, Sequence[str]]]
) -> Table:
    """Write several feeds as one table with one row per uuid. See `merge_feeds` for `feeds`."""
    table = Table(lake, "silver/pooled_stories")
    all_uuids = union_all(df.select("uuid") for df, _ in feeds.values())
    table.overwrite(merge_feeds(feeds), probe=all_uuids)
    return table


def migrate_legacy_stories(lake: Lake, legacy_df: DataFrame) -> Table:
    """Write a typed copy of a string-only bronze table, partitioned by UTC publication day.

    The legacy table is not modified. Raises `VerificationError` if the row counts differ.
    """
    table = Table(
        lake, f"bronze/{lake.feed}/migrated_stories", PUBLICATION_PARTITION_COLUMNS
    )
    written, expected = run_concurrently(
        lake.spark, lambda: table.overwrite(restore_types(legacy_df)), legacy_df.count
    )
    if written != expected:
        raise VerificationError(
            f"{expected} legacy stories became {written} migrated ones"
        )
    return table
