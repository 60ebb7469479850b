"""Deduplication and top-N selection by key.

These operators either filter on `row_number` or aggregate to a minimum. Spark applies both to each
input split before the shuffle, so even a hot key with a third of all rows shuffles few per split.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from wirelake.operators.frames import union_all
from wirelake.operators.joins import prefilter_by_keys
from wirelake.schemas import ARRIVAL_ORDER


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key by `order`, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def keep_first(
    rows: DataFrame,
    keys: Sequence[str] = ("uuid",),
    order: Sequence[Column | str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`. Null keys form one group."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def keep_last(
    rows: DataFrame,
    keys: Sequence[str] = ("uuid",),
    order: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order`. Null keys form one group."""
    return keep_first(rows, keys, [desc(name) for name in order])


def first_deliveries(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the uuid, arrival order and `columns` of each uuid's first delivery.

    `columns` are projected first, so the shuffle carries a domain or a length instead of full text.
    """
    return keep_first(deliveries.select("uuid", *ARRIVAL_ORDER, *columns))


def deduplicate_stories(deliveries: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop deliveries with a null uuid, then deduplicate with `first_deliveries`."""
    return first_deliveries(deliveries.filter(isnotnull("uuid")), *columns)


def find_changed_first_deliveries(
    existing: DataFrame, batch: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the uuids whose first delivery changes when `batch` is appended to `existing`.

    `fields` must start with the arrival order columns, followed by any others. They are returned in
    the structs `new` and `old`; `old` is null for a uuid not in `existing`. `batch` is read more
    than once.
    """
    candidates = prefilter_by_keys(existing.select("uuid", *fields), batch, "uuid")
    delivery = struct(*fields)
    return (
        union_all(
            [candidates.withColumn("_stored", lit(True)), batch.select("uuid", *fields)]
        )
        .groupBy("uuid")
        .agg(
            F.min(delivery).alias("new"),
            F.min(when(col("_stored"), delivery)).alias("old"),
        )
        .filter(~col("old").eqNullSafe(col("new")))
    )


def merge_feeds(feeds: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Merge feeds into one row per uuid, with the union of their columns.

    `feeds` maps each feed name to its DataFrame and the integer columns that order its deliveries
    within an extraction. The earliest extraction is kept, with ties going to the feed listed first.
    `feed` names the selected row's feed, and `feed_count` is the number of feeds with that uuid.
    """
    combined = union_all(
        rows.withColumns(
            {
                "feed": lit(name),
                "_feed_no": lit(feed_idx),
                "_order": array(*order).cast("array<bigint>"),
            }
        )
        for feed_idx, (name, (rows, order)) in enumerate(feeds.items())
    )
    story = struct(*combined.drop("uuid", "_feed_no", "_order").columns)
    deduplicated = combined.groupBy("uuid").agg(
        min_by(story, struct("extracted_at", "_feed_no", "_order")).alias("story"),
        bit_count(bit_or(expr("shiftleft(1L, _feed_no)"))).alias("feed_count"),
    )
    return deduplicated.select("uuid", "story.*", "feed_count")
