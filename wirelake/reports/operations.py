"""Operational reports for monitoring extractions, table writes and pipeline runs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    sequence,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from wirelake.functions.times import MINUTE, period_number, utc_date, within_days
from wirelake.lake.layout import BRONZE_SOURCES, BRONZE_STORIES, GOLD, SILVER
from wirelake.operators.joins import null_safe_join
from wirelake.operators.sequences import exact_median, with_preceding_rows
from wirelake.schemas import EDITION_KEY
from wirelake.sources.responses import classify_responses


def daily_write_metrics(write_log: DataFrame) -> DataFrame:
    """Aggregate write metrics per day, table and mode, after dropping duplicate log records."""
    keys = ["write_date", "table_name", "mode"]
    writes = write_log.distinct().withColumn("write_date", utc_date("written_at"))
    totals = writes.groupBy(*keys).agg(
        count("*").alias("write_count"),
        count_distinct("run_id").alias("run_count"),
        count_distinct("path").alias("path_count"),
        F.sum("row_count").alias("rows_written"),
        F.max("row_count").alias("largest_write"),
    )
    histogram = writes.groupBy(*keys, "row_count").agg(count("*").alias("frequency"))
    return null_safe_join(
        totals, exact_median(histogram, keys, "row_count", "median_write"), keys
    )


def run_statuses(write_log: DataFrame) -> DataFrame:
    """Derive each run's `status` from its last write to each of the four main tables.

    The status is `unfinished` if silver or gold was not written, `out_of_order` if a table is older
    than its input, `stale_input` if a bronze table was not reloaded, and `complete` otherwise.
    """

    def last_write(table_name: str) -> Column:
        return F.max(when(col("table_name") == table_name, col("written_at")))

    stories, sources, silver, gold = map(
        last_write, (BRONZE_STORIES, BRONZE_SOURCES, SILVER, GOLD)
    )
    status = (
        when(silver.isNull() | gold.isNull(), "unfinished")
        .when((silver < greatest(stories, sources)) | (gold < silver), "out_of_order")
        .when(stories.isNull() | sources.isNull(), "stale_input")
        .otherwise("complete")
    )
    return (
        write_log.distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("write_count"),
            F.min("written_at").alias("first_write"),
            F.max("written_at").alias("last_write"),
            status.alias("status"),
        )
    )


def detect_row_count_drops(
    write_log: DataFrame,
    window_size: int = 7,
    min_history: int = 3,
    min_ratio: float = 0.5,
) -> DataFrame:
    """Return overwrites whose row count is below `min_ratio` times the path's rolling mean.

    The mean covers the previous `window_size` overwrites and requires at least `min_history`.
    """
    order_cols = ["written_at", "run_id", "row_count"]
    writes = with_preceding_rows(
        write_log.filter(col("mode") == "overwrite")
        .select("path", *order_cols)
        .distinct(),
        "earlier",
        ["row_count"],
        window_size,
        keys=["path"],
        order=order_cols,
        chunk=period_number("written_at", MINUTE),
    )
    prior_counts = col("earlier.row_count")
    prior_total = aggregate(prior_counts, lit(0.0), lambda acc, x: acc + x)
    with_baseline = writes.filter(size(prior_counts) >= min_history).select(
        "path",
        *order_cols,
        try_element_at(prior_counts, lit(-1)).alias("previous_rows"),
        try_divide(prior_total, size(prior_counts)).alias("usual_rows"),
    )
    return with_baseline.filter(col("row_count") < min_ratio * col("usual_rows"))


def days_without_stories(
    responses: DataFrame, editions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the days on which a configured edition received no stories, with the reason.

    Both `first_day` and `last_day` are inclusive.
    """
    if last_day < first_day:
        raise ValueError(f"the range from {first_day} to {last_day} is empty")
    start, end = lit(first_day), lit(last_day)
    expected = editions.withColumn("missed_date", explode(sequence(start, end)))
    received = (
        classify_responses(responses.filter(within_days("extracted_at", start, end)))
        .groupBy(*EDITION_KEY, utc_date("extracted_at").alias("missed_date"))
        .agg(
            count("*").alias("request_count"),
            F.max(array_size("records")).alias("largest"),
        )
    )
    reason = (
        when(isnull("request_count"), "not_requested")
        .when(isnull("largest"), "failed")
        .otherwise("empty")
    )
    return (
        expected.join(received, [*EDITION_KEY, "missed_date"], "left")
        .filter(coalesce("largest", lit(0)) == 0)
        .select("edition", "missed_date", "request_count", reason.alias("reason"))
        .fillna(0)
    )


def pages_to_refetch(responses: DataFrame) -> DataFrame:
    """Return each extraction's pages that failed every attempt, with the last status and outcome.

    These pages leave data gaps even on days when the edition received other stories.
    """
    last_attempt = max_by(struct("http_status", "outcome"), "response_id")
    return (
        classify_responses(responses)
        .groupBy(*EDITION_KEY, "extracted_at", "page")
        .agg(
            count("*").alias("attempts"),
            count("records").alias("good"),
            last_attempt["http_status"].alias("last_status"),
            last_attempt["outcome"].alias("last_outcome"),
        )
        .filter(col("good") == 0)
        .drop("good")
    )
