"""Column-level statistics for any table, each computed in a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import (
    AtomicType,
    DoubleType,
    FloatType,
    NumericType,
    StructField,
)

from wirelake.functions.text import cast_to_string, quoted_col


def count_nulls_by_column(df: DataFrame) -> DataFrame:
    """Return one row per column with `column_name`, `filled_rows` and `null_rows`."""
    column_counts = [
        struct(
            lit(name).alias("column_name"),
            count(quoted_col(name)).alias("filled_rows"),
            count_if(quoted_col(name).isNull()).alias("null_rows"),
        )
        for name in df.columns
    ]
    return df.agg(array(*column_counts).alias("counts")).select(inline("counts"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, minimum and maximum.

    Numeric columns get `min_number` and `max_number`, ignoring NaN. Other atomic types get
    `min_text` and `max_text`; nested types get neither. Pre-aggregating by column and value spreads
    a column's distinct values across all tasks and combines skewed values before the shuffle.
    """
    numeric_cols = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    name, value = col("column_name"), col("value")
    text_value = when(name.isin(atomic_cols) & ~name.isin(numeric_cols), value)
    numeric_value = when(
        name.isin(numeric_cols) & (value != "NaN"), value.try_cast("double")
    )

    stringified = df.select(*map(_comparable_text, df.schema))
    unpivoted = stringified.unpivot([], None, "column_name", "value")
    frequencies = unpivoted.groupBy(name, value).agg(count("*").alias("frequency"))
    # Add a placeholder row per column so that an empty table still reports its columns.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(df.columns)).alias("column_name"), lit(0).alias("frequency")
    )
    return (
        frequencies.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(name)
        .agg(
            F.sum("frequency").alias("row_count"),
            F.sum(when(value.isNull(), col("frequency"))).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(text_value).alias("min_text"),
            F.max(text_value).alias("max_text"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
        )
    )


def _comparable_text(field: StructField) -> Column:
    """Cast a column to strings that are equal if and only if the original values are equal."""
    value = quoted_col(field.name)
    if isinstance(field.dataType, DoubleType | FloatType):
        value += 0.0  # Normalize -0.0 to 0.0.
    return cast_to_string(value, field.dataType).alias(field.name)
