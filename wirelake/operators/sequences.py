"""Skew-resistant ordered window operations.

A standard window sorts all rows of a key in one task. These functions split each key's rows into
chunks, process the chunks in parallel, and then carry only a few rows per chunk across chunk
boundaries. `chunk` is any expression that is non-decreasing in `order`, such as the leading sort
timestamp truncated to the minute. The choice of `chunk` does not affect the results.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    isnull,
    lag,
    lead,
    lit,
    nvl2,
    signum,
    sqrt,
    struct,
    unix_micros,
    when,
)


def with_preceding_rows(
    rows: DataFrame,
    name: str,
    fields: Sequence[str],
    count: int,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
) -> DataFrame:
    """Add column `name` with the `fields` of up to `count` prior rows as structs, oldest first."""

    def collect_preceding(window: WindowSpec) -> Column:
        return collect_list(struct(*fields)).over(window.rowsBetween(-count, -1))

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    flagged = rows.withColumn("_chunk", chunk).withColumns(
        {
            name: collect_preceding(chunk_window),
            "_opens": isnull(lag("_chunk", count).over(chunk_window)),
            "_closes": isnull(lead("_chunk", count).over(chunk_window)),
        }
    )
    # The first `count` rows of a chunk only look back at rows within `count` of a chunk boundary.
    heads = (
        flagged.filter(col("_opens") | col("_closes"))
        .withColumn(name, collect_preceding(Window.partitionBy(*keys).orderBy(*order)))
        .filter("_opens")
    )
    return (
        flagged.filter(~col("_opens"))
        .unionByName(heads)
        .drop("_chunk", "_opens", "_closes")
    )


def with_running_total(
    rows: DataFrame,
    name: str,
    amount: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    grand_total: str | None = None,
) -> DataFrame:
    """Add column `name` with the exclusive running total of `amount` per key, starting at 0.

    If set, `grand_total` names an extra column with the key's overall sum. `rows` is read twice.
    """
    key_window = Window.partitionBy(*[f"_chunk.{key}" for key in keys]).orderBy(
        "_chunk._place"
    )
    chunk_window = Window.partitionBy("_chunk").orderBy(*order)

    def sum_preceding(value: Column | str, window: WindowSpec) -> Column:
        total = F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))
        return coalesce(total, lit(0))

    chunked = rows.withColumn("_chunk", struct(*keys, chunk.alias("_place")))
    total_cols = {"_carried": sum_preceding("_amount", key_window)}
    if grand_total:
        full_window = key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        total_cols[grand_total] = F.sum("_amount").over(full_window)
    totals = (
        chunked.groupBy("_chunk")
        .agg(F.sum(amount).alias("_amount"))
        .withColumns(total_cols)
    )
    return (
        chunked.join(totals, "_chunk")
        .withColumn(name, col("_carried") + sum_preceding(amount, chunk_window))
        .drop("_chunk", "_amount", "_carried")
    )


def exact_median(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, name: str
) -> DataFrame:
    """Compute the exact median of the integer `value_col` per key, weighted by `frequency`.

    Nulls are ignored and the two middle values are averaged. Spark's built-in `median` holds all of
    a key's distinct values in one task; here a task handles roughly sqrt(largest value) of them.
    """
    cumulative = with_running_total(
        frequencies,
        "_below",
        nvl2(value_col, "frequency", lit(0)),
        keys=keys,
        order=[value_col],
        chunk=(signum(value_col) * sqrt(F.abs(col(value_col).cast("double")))).cast(
            "long"
        ),
        grand_total="_all",
    )
    half = col("_all") / 2
    middle = cumulative.filter(
        half.between(col("_below"), col("_below") + col("frequency"))
    )
    return middle.groupBy(*keys).agg(avg(value_col).alias(name))


def merge_intervals(
    intervals: DataFrame, key: str, max_gap_seconds: int, weight_col: str
) -> DataFrame:
    """Merge each key's intervals (`started_at`, `ended_at`) at most `max_gap_seconds` apart.

    `weight_col` is summed. A key's intervals are sorted in a single task, so pre-aggregate
    individual events to one interval per time bucket.
    """
    key_window = Window.partitionBy(key).orderBy("started_at", "ended_at")
    prev_end = F.max("ended_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (
        unix_micros("started_at") - unix_micros(prev_end) <= max_gap_seconds * 10**6
    )
    return (
        intervals.withColumn("_opens", when(within_gap, 0).otherwise(1))
        .withColumn("_run", F.sum("_opens").over(key_window))
        .groupBy(key, "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum(weight_col).alias(weight_col),
        )
        .drop("_run")
    )
