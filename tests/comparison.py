"""Helpers for comparing a query's result against its reference SQL, run in DuckDB."""

import os
from collections import Counter
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from wirelake.statements import load_query_sql, with_definitions


def sample_dir(name: str) -> str:
    """Return the path of the named sample dataset under `TEST_DATA_DIR`."""
    if not (samples_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(samples_root) / name)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement with the shared definitions in scope and return its rows."""
    return to_row_tuples(run_sql(data_dir, with_definitions(statement)))


def to_row_tuples(table: pa.Table | DataFrame) -> list[tuple]:
    """Convert rows to tuples, normalizing timestamps to timezone-naive UTC."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(
        zip(
            *[map(_normalize_value, column.to_pylist()) for column in table.columns],
            strict=True,
        )
    )


def assert_same_rows(actual: DataFrame | list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_counts = Counter(
        to_row_tuples(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_counts = Counter(tuple(map(_normalize_value, row)) for row in expected)
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def assert_matches_sql(result: DataFrame, query: Callable, data_dir: str) -> None:
    """Assert that the result's columns, types and rows match the query's reference SQL."""
    expected = run_sql(data_dir, load_query_sql(query))
    actual = result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(to_row_tuples(actual), to_row_tuples(expected))


def assert_matches_statement(
    spark: SparkSession, query: Callable, data_dir: str
) -> None:
    assert_matches_sql(query(spark, data_dir), query, data_dir)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.replace(tzinfo=None) - value.utcoffset()
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return value
