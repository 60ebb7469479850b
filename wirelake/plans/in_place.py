"""Map-side filtering and enrichment of stories.

Bronze and silver are both partitioned by publication day, so story text can move between them
without a shuffle. Only keys are shuffled, and the results are broadcast up to a size threshold.
Above it, rows fall back to a shuffle join and are repartitioned by day, with the same result.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
)

from wirelake.lake import AppendTable
from wirelake.lake.batches import Days
from wirelake.lake.layout import PUBLICATION_PARTITION_COLUMNS
from wirelake.lake.scratch import materialize
from wirelake.lake.stored import FILE, INDEX
from wirelake.operators.enrich import MatchBy, attach_sources
from wirelake.operators.frames import MAX_BROADCAST_ROWS
from wirelake.operators.joins import select_hot_keys

# The catalogue columns used by silver take about 100 bytes per row.
MAX_BROADCAST_SOURCES = 500_000

_CATALOGUE_JOIN_KEYS = {MatchBy.DOMAIN: "domain", MatchBy.SOURCE_ID: "source_id"}


def read_filtered_rows(
    table: AppendTable,
    filter_fn: Callable[[DataFrame], DataFrame],
    batches: Sequence[str],
    days: Days | None = None,
) -> DataFrame:
    """Read the rows of the given batches and days that pass `filter_fn`, clustered by day.

    `filter_fn` reads and shuffles only the columns it needs. The positions of the selected rows are
    packed into 64-bit bitmaps, which then filter a scan of the full rows. Only Parquet exposes row
    positions.
    """
    if table.lake.file_format != "parquet":
        return repartition_by_day(filter_fn(table.read_batches(batches, days)))
    df = table.read_batches(batches, days, placed=True)
    word_index = shiftright(INDEX, 6)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col(INDEX) % 64).cast("int")
    )
    grouped = filter_fn(df).groupBy(col(FILE).alias("_file"), word_index.alias("_word"))
    bitmaps = materialize(grouped.agg(bit_or(bit_mask).alias("_bits")))
    matches_word = (col(FILE) == col("_file")) & (word_index == col("_word"))
    is_selected = matches_word & (bit_mask.bitwiseAND(col("_bits")) != 0)
    if bitmaps.count() > MAX_BROADCAST_ROWS:
        return repartition_by_day(
            df.join(bitmaps, is_selected, "left_semi").drop(FILE, INDEX)
        )
    return df.join(broadcast(bitmaps), is_selected, "left_semi").drop(FILE, INDEX)


def attach_in_place(
    stories: DataFrame, catalogue: DataFrame, match_by: MatchBy
) -> DataFrame:
    """Apply `attach_sources` to stored stories while keeping them clustered by day.

    If the catalogue is too large to broadcast, only its rows for the hottest join keys are
    broadcast, and only the remaining stories are shuffled. The stories are then read three times.
    """
    if catalogue.count() <= MAX_BROADCAST_SOURCES:
        return attach_sources(stories, broadcast(catalogue), match_by)
    story_key = col(match_by.value[0])
    source_key = col(_CATALOGUE_JOIN_KEYS[match_by])
    story_counts = stories.groupBy(story_key.alias("key")).agg(count("*").alias("uses"))
    source_counts = catalogue.groupBy(source_key.alias("key")).agg(
        count("*").alias("rows")
    )
    key_stats = materialize(
        story_counts.join(source_counts, "key", "left").fillna({"rows": 1})
    )
    hot_keys = broadcast(
        select_hot_keys(key_stats, MAX_BROADCAST_SOURCES).toDF("_busy")
    )
    hot_sources = catalogue.join(hot_keys, source_key == col("_busy"), "left_semi")
    is_hot = story_key == col("_busy")
    hot_df, cold_df = (
        stories.join(hot_keys, is_hot, how) for how in ("left_semi", "left_anti")
    )
    cold_enriched = repartition_by_day(attach_sources(cold_df, catalogue, match_by))
    return attach_sources(hot_df, broadcast(hot_sources), match_by).unionByName(
        cold_enriched
    )


def repartition_by_day(stories: DataFrame) -> DataFrame:
    """Rebalance stories into few partitions per day, splitting skewed days across several."""
    return stories.hint("rebalance", *PUBLICATION_PARTITION_COLUMNS)
