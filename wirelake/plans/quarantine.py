"""Quarantine invalid records with a failure reason instead of failing the job or dropping them."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from wirelake.errors import VerificationError
from wirelake.functions.stories import published_time, source_domain
from wirelake.functions.text import is_blank, true_condition_names
from wirelake.lake import AppendTable, Lake
from wirelake.lake.scratch import materialize, materialized_briefly
from wirelake.operators.enrich import REQUIRED_STORY_COLUMNS
from wirelake.operators.frames import require_columns
from wirelake.session import Result, run_concurrently
from wirelake.sources.responses import get_invalid_responses, parse_responses


def quarantine_rows(
    table: AppendTable, df: DataFrame, keys: Sequence[str], batch: str | None = None
) -> int:
    """Append rows to a quarantine table idempotently.

    A named batch is only ever written once. Without a name, rows whose `keys` exist are skipped.
    """
    if batch is None and table.batches():
        df = materialize(df.join(table.read().select(*keys), list(keys), "left_anti"))
    return table.append(df, batch)


def quarantine(
    rejected: AppendTable, responses: DataFrame, batch: str | None = None
) -> int:
    """Quarantine invalid responses with their outcome and body."""
    return quarantine_rows(
        rejected,
        get_invalid_responses(responses),
        ["response_id", "extracted_at"],
        batch,
    )


def load_with_quarantine(
    rejected: AppendTable,
    responses: DataFrame,
    record_schema: StructType,
    load: Callable[[DataFrame], Result],
    batch: str | None = None,
) -> Result:
    """Parse the responses once, then concurrently `load` them and quarantine the invalid ones."""
    spark = rejected.lake.spark
    with materialized_briefly(
        spark, parse_responses(responses, record_schema)
    ) as parsed_df:
        tasks = partial(load, parsed_df), partial(
            quarantine, rejected, parsed_df, batch
        )
        return run_concurrently(spark, *tasks)[0]


def with_validation_errors(stories: DataFrame) -> DataFrame:
    """Add `reasons`, a comma-separated list of failed silver checks, empty for a valid story."""

    def is_null_or_empty(column: Column) -> Column:
        return coalesce(column, lit("")) == ""

    require_columns(stories, REQUIRED_STORY_COLUMNS, "stories")
    error_conditions = {
        "no_uuid": is_null_or_empty(col("uuid")),
        "no_title": is_blank("title"),
        "no_domain": is_null_or_empty(source_domain()),
        "no_time": published_time(stories.columns).isNull(),
    }
    return stories.withColumn("reasons", true_condition_names(error_conditions))


def validate_stories(
    lake: Lake, stories: DataFrame, batch: str
) -> tuple[DataFrame, DataFrame]:
    """Split a batch of stories into a valid table and a quarantine table; return both parts.

    Raises `SchemaError` if a required column is missing, and `VerificationError` if the output
    row counts do not add up to the input row count.
    """
    valid_table = AppendTable(lake, f"bronze/{lake.feed}/valid_stories")
    quarantine_table = AppendTable(lake, f"quarantine/{lake.feed}/invalid_stories")
    checked_df = with_validation_errors(stories)
    is_valid = col("reasons") == ""
    valid_count, invalid_count, input_count = run_concurrently(
        lake.spark,
        lambda: valid_table.append(checked_df.filter(is_valid).drop("reasons"), batch),
        lambda: quarantine_table.append(checked_df.filter(~is_valid), batch),
        stories.count,
    )
    if valid_count + invalid_count != input_count:
        raise VerificationError(
            f"{input_count} stories became {valid_count} valid and {invalid_count} invalid"
        )
    return valid_table.read_batch(batch), quarantine_table.read_batch(batch)
