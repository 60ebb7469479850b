"""Base class and shared utilities for streaming jobs.

Spark replays an incomplete micro-batch with the same batch ID. Every table write is keyed by that
ID and is idempotent, so a job can be stopped at any point and restarted with exactly-once output.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wirelake.errors import TableStateError
from wirelake.functions.stories import extracted_date
from wirelake.lake import AppendTable, Lake
from wirelake.operators.frames import distinct_days, union_all
from wirelake.session import state_on_disk
from wirelake.sources.inputs import BYTES_PER_BATCH


def watch_folder(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream."""
    # By default, Spark ignores files over a week older than the newest one, such as restored files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(input_dir)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)


def with_totals(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Union each micro-batch with one running-total row for each key it contains.

    That row holds the key's row count (`_total`) and `aggregates` across all batches. Spark keeps
    one small state entry per key and partially aggregates hot keys before the shuffle. Comparing
    the totals with the batch's own rows shows what the batch changed.
    """
    return union_all([df, df.groupBy(key).agg(count("*").alias("_total"), *aggregates)])


class StreamJob(ABC):
    """Base class for jobs that write micro-batches to tables, checkpointed in the lake by `name`."""

    def __init__(self, lake: Lake, name: str) -> None:
        self.lake = lake
        self.name = name
        self._checkpoint = f"{lake.root}/checkpoints/{name}"

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformations that produce each micro-batch."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch: str) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on an interval such as `"1 minute"`, or with `availableNow` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._apply_numbered)
        with state_on_disk(stream_df.sparkSession):
            return writer.trigger(**trigger).start(
                outputMode="update", checkpointLocation=self._checkpoint
            )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all pending input, then return."""
        self.start(stream_df).awaitTermination()

    def _apply_numbered(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch after verifying that the checkpoint has not been replaced.

        A new checkpoint resets batch IDs, so new batches would be skipped as already committed.
        """
        files = self.lake.files
        query_id_path = f"{self.lake.root}/state/{self.name}/_query_id"
        query_id = json.loads(files.read_text(f"{self._checkpoint}/metadata"))["id"]
        if not files.exists(query_id_path):
            files.publish_text(query_id_path, query_id)
        if files.read_text(query_id_path) != query_id:
            raise TableStateError(
                f"{self.name} lost its checkpoint; restore it or rename the job"
            )
        self.apply(batch_df, f"{self.name}-{batch_id}")


class ArrivalLog:
    """Deduplication log of a stream's rows, stored in a table partitioned by extraction date.

    A watermark would drop late rows, and without one Spark's state store grows unbounded, so this
    log keeps the state in files instead. Duplicates share an extraction time, so a micro-batch
    reads only the partitions for its own dates, however late its rows arrive.
    """

    def __init__(self, lake: Lake, path: str, keys: Sequence[str]) -> None:
        self.table = AppendTable(lake, f"state/{path}", ["extracted_date"])
        self._keys = ["extracted_date", *keys]

    def admit(self, batch_df: DataFrame, batch: str) -> DataFrame:
        """Log and return the distinct rows not seen in earlier batches, adding `extracted_date`."""
        dated_df = batch_df.withColumn("extracted_date", extracted_date())
        new_df = dated_df.distinct()
        if self.table.batches():
            existing_df = self.table.read(
                before=batch, days=distinct_days(dated_df, "extracted_date")
            )
            new_df = new_df.join(existing_df, self._keys, "left_anti")
        self.table.append(new_df, batch, probe=batch_df)
        return self.table.read_batch(batch)
