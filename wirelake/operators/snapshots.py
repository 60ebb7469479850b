"""Operators for full-refresh tables. A snapshot is all rows with the same `extracted_at`."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
)

from wirelake.functions.times import DAY, period_number
from wirelake.lake.scratch import materialize_with_metrics
from wirelake.operators.frames import MAX_BROADCAST_ROWS


def filter_as_of(df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows extracted at or before `as_of`, which must be timezone-aware."""
    if as_of.tzinfo is None:
        raise ValueError(f"the moment {as_of} needs a time zone")
    return df.filter(col("extracted_at") <= as_of)


def snapshot_as_of(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the snapshot effective at `as_of`, or no rows if none existed yet."""
    effective_at = filter_as_of(snapshots, as_of).select(F.max("extracted_at"))
    return snapshots.filter(col("extracted_at") == effective_at.scalar())


def earliest_snapshot(snapshots: DataFrame) -> DataFrame:
    """Return the rows of the earliest snapshot."""
    earliest_at = snapshots.select(F.min("extracted_at"))
    return snapshots.filter(col("extracted_at") == earliest_at.scalar())


def build_snapshot_timeline(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot with `snapshot_at`, 1-based `snapshot_no` and `next_snapshot_at`.

    The window is unpartitioned, but it sees only one row per snapshot regardless of table size.
    """
    window = Window.orderBy("snapshot_at")
    snapshot_times = snapshots.select(
        col("extracted_at").alias("snapshot_at")
    ).distinct()
    return snapshot_times.withColumns(
        {
            "snapshot_no": row_number().over(window),
            "next_snapshot_at": lead("snapshot_at").over(window),
        }
    )


def with_effective_snapshot(df: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add `snapshot_at`, the latest snapshot at or before each row's `extracted_at`, or null.

    Each snapshot is exploded to one row per day it was effective, which turns the as-of join into
    an equi-join on the day. Rows later than the last snapshot use that snapshot's day as join key.
    """
    first_day = period_number("snapshot_at", DAY)
    last_day = coalesce(period_number("next_snapshot_at", DAY), first_day)
    snapshots_by_day, metrics = materialize_with_metrics(
        build_snapshot_timeline(snapshots).select(
            "snapshot_at",
            "next_snapshot_at",
            explode(sequence(first_day, last_day)).alias("_day"),
        ),
        size=count("*"),
        last_day=F.max("_day"),
    )
    if metrics["size"] <= MAX_BROADCAST_ROWS:
        snapshots_by_day = broadcast(snapshots_by_day)
    extracted_at = col("extracted_at")
    join_conditions = [
        least(period_number(extracted_at, DAY), lit(metrics["last_day"]))
        == col("_day"),
        extracted_at >= col("snapshot_at"),
        coalesce(extracted_at < col("next_snapshot_at"), lit(True)),
    ]
    return df.join(snapshots_by_day, join_conditions, "left").drop(
        "_day", "next_snapshot_at"
    )
