"""General-purpose DataFrame helpers."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, StructType

from wirelake.errors import SchemaError
from wirelake.functions.text import cast_to_string, quoted_col, to_json_string, quoted

# For rows of a few fixed-width columns, this keeps a broadcast under about 100 MB.
MAX_BROADCAST_ROWS = 2_000_000


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser knows to be empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def select_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select `columns` in order, quoting their names so that special characters are safe."""
    return (
        rows
        if rows.columns == list(columns)
        else rows.selectExpr(*map(quoted, columns))
    )


def require_columns(rows: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise `SchemaError` if `rows` is missing any of `columns`."""
    if missing := [name for name in columns if name not in rows.columns]:
        raise SchemaError(f"{dataset_name} must have the columns: {', '.join(missing)}")


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def distinct_days(rows: DataFrame, *days: Column | str) -> list[date | None]:
    """Collect the distinct dates in `days`, sorted nulls first. Date cardinality is bounded."""
    date_rows = rows.select(explode(array(*days)).alias("day")).distinct().collect()
    return sorted(
        (row.day for row in date_rows), key=lambda day: (day is not None, day)
    )


def in_days(column: str, days: Collection[date | None]) -> Column:
    """Test whether a date column is in `days`. `None` matches nulls; the result is never null."""
    # Cast from strings: Spark converts Python dates before 1583 incorrectly, and feeds send year 1.
    dates = [lit(day.isoformat()).cast(DateType()) for day in days if day is not None]
    return when(isnull(column), None in days).otherwise(col(column).isin(dates))


def lists_as_json(rows: DataFrame, *columns: str) -> DataFrame:
    """Serialise the given array columns as compact JSON strings."""
    return rows.withColumns({name: to_json_string(name) for name in columns})


def stringify_columns(rows: DataFrame) -> DataFrame:
    """Cast non-numeric, non-boolean columns to string, replacing their nulls with empty strings."""

    def stringify(name: str) -> Column:
        data_type = rows.schema[name].dataType
        if isinstance(data_type, NumericType | BooleanType):
            return quoted_col(name)
        return coalesce(cast_to_string(quoted_col(name), data_type), lit("")).alias(
            name
        )

    return rows.select(*map(stringify, rows.columns))


def hash_sum(schema: StructType) -> Column:
    """Return an aggregate checksum of the columns in `schema` that ignores row and column order."""
    # xxhash64 skips nulls, so null flags are hashed too. Nested values are hashed as JSON.
    columns = sorted(schema.names)
    values = [
        cast_to_string(quoted_col(name), schema[name].dataType) for name in columns
    ]
    null_flags = [quoted_col(name).isNull() for name in columns]
    return F.sum(xxhash64(*values, *null_flags).cast("decimal(38, 0)"))


def fingerprint(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent checksum of the rows."""
    row_count, checksum = rows.agg(count("*"), hash_sum(rows.schema)).first()
    return row_count, int(checksum or 0)
