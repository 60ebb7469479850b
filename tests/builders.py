"""Builders for small test DataFrames. Unspecified fields are null or take a simple default."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, raise_error, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import to_row_tuples
from wirelake import schemas
from wirelake.lake import Lake


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


_LINEAGE = {
    "extracted_at": utc_timestamp("2025-03-10 12:00"),
    "query_locale": "us",
    "query_language": "en",
    "page": 1,
}


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def make_story(
    uuid: str | None, domain: str = "a.test", day: int | None = 10, **overrides: object
) -> dict:
    """Build a story record published on the given day of March 2025."""
    published = None if day is None else f"2025-03-{day:02d}T08:00:00Z"
    return {
        "uuid": uuid,
        "url": f"https://{domain}/{uuid}",
        "published_at": published,
        **overrides,
    }


def make_delivery_rows(*stories: dict) -> list[dict]:
    lineage = {**_LINEAGE, "origin_endpoint": "top_stories", "response_id": 1}
    return [
        {**lineage, "position": position, **row} for position, row in enumerate(stories)
    ]


def make_deliveries_df(spark: SparkSession, *stories: dict) -> DataFrame:
    return make_df(spark, schemas.DELIVERED_STORY, make_delivery_rows(*stories))


def make_catalogue_df(spark: SparkSession, *sources: dict | str) -> DataFrame:
    """Build a source catalogue DataFrame from source records or domain strings."""
    rows = [
        {"source_id": s[0], "domain": s} if isinstance(s, str) else s for s in sources
    ]
    return make_df(spark, schemas.LISTED_SOURCE, [{**_LINEAGE, **row} for row in rows])


def make_response(*records: dict, **overrides: object) -> dict:
    """Build an API response whose JSON body contains the given records."""
    return {"body": json.dumps({"data": records}), **overrides}


def make_response_rows(*responses: dict) -> list[dict]:
    defaults = {**_LINEAGE, "http_status": 200, "query_limit": 100}
    return [
        {**defaults, "response_id": 100 + n, **row} for n, row in enumerate(responses)
    ]


def make_responses_df(spark: SparkSession, *responses: dict) -> DataFrame:
    return make_df(spark, schemas.STORY_RESPONSE, make_response_rows(*responses))


def evaluate_column_function(
    spark: SparkSession, function: Callable[[Column], Column], texts: list
) -> list:
    """Apply a column function to each text and collect the results."""
    df = make_df(
        spark, schemas.columns(text=schemas.TEXT), [{"text": text} for text in texts]
    )
    return [value for (value,) in to_row_tuples(df.select(function(df.text)))]


def with_failing_title(df: DataFrame, uuid: str) -> DataFrame:
    """Inject an error that is raised when the title of the story with this uuid is evaluated."""
    failure = when(col("uuid") == uuid, raise_error("planned failure"))
    # Shuffle first, or the optimiser would raise the error before any write has started.
    return df.repartition(2).withColumn("title", failure.otherwise(col("title")))


def list_data_files(location: str) -> set[str]:
    return {str(path.relative_to(location)) for path in Path(location).rglob("part-*")}


def corrupt_data_files(location: str, except_in: str) -> None:
    """Overwrite data files with invalid bytes, so that any attempt to read them fails."""
    files_to_corrupt = [
        name for name in list_data_files(location) if except_in not in name
    ]
    assert files_to_corrupt
    for name in files_to_corrupt:
        Path(location, name).write_bytes(b"not parquet")


def read_audit_trail(lake: Lake) -> list[tuple]:
    return to_row_tuples(
        lake.audit.read()
        .orderBy("written_at")
        .select("table_name", "mode", "row_count")
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
