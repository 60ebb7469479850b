"""Read input tables from a data directory, each a Parquet file or directory named `NAME.parquet`.

A lake path can be used as the data directory for inputs that have a corresponding lake table.
"""

from pyspark.sql import DataFrame, SparkSession

from wirelake import schemas
from wirelake.lake import Lake
from wirelake.operators.frames import empty_frame, union_all

# A backlog is processed in micro-batches of this size, with progress checkpointed after each.
BYTES_PER_BATCH = 32 * 2**30

INPUT_SCHEMAS = {
    "story_responses": schemas.STORY_RESPONSE,
    "source_responses": schemas.SOURCE_RESPONSE,
    "story_archive": schemas.DELIVERED_STORY,
    "source_catalogue": schemas.LISTED_SOURCE,
    "source_snapshots": schemas.LISTED_SOURCE,
    "partner_stories": schemas.PARTNER_STORY,
    "legacy_stories": schemas.LEGACY_STORY,
    "write_log": schemas.WRITE_RECORD,
    "feed_editions": schemas.EDITION,
    "page_attempts": schemas.PAGE_ATTEMPT,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    schema = INPUT_SCHEMAS[name]
    lake = Lake(spark, data_dir)
    lake_tables = {
        "story_responses": lake.landed_stories,
        "source_responses": lake.landed_sources,
        "page_attempts": lake.landed_attempts,
        "story_archive": lake.bronze_stories,
        "source_catalogue": lake.bronze_sources,
        "write_log": lake.audit,
    }
    if name in lake_tables and lake.bronze_stories.exists():
        existing_dfs = [lake_tables[name].read()] if lake_tables[name].exists() else []
        return union_all([empty_frame(spark, schema), *existing_dfs]).select(
            *schema.names
        )
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    # The file stream source rejects a single-file path but accepts a glob matching only that path.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(pattern)
