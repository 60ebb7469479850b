"""Compact the small files that appends create in each day partition."""

import math
from collections.abc import Mapping
from datetime import date
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    xxhash64,
)

from wirelake.lake import AppendTable
from wirelake.operators.frames import empty_frame
from wirelake.schemas import BIGINT, DATE, columns

TARGET_FILE_BYTES = 128 * 2**20


def files_per_day(table: AppendTable) -> DataFrame:
    """Return the number of data `files` and total `bytes` per day, without opening any file."""
    (day_col,), spark = table.partition_by, table.lake.spark
    if not (folders := table.current_folders()):
        return empty_frame(
            spark, columns(**{day_col: DATE}, files=BIGINT, bytes=BIGINT)
        )
    files = spark.read.format("binaryFile").load(folders, recursiveFileLookup=True)
    file_day = (
        regexp_extract("path", "=([^=/]*)/[^/]*$", 1).try_cast(DATE).alias(day_col)
    )
    return files.groupBy(file_day).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact_days(
    table: AppendTable, target_bytes: int = TARGET_FILE_BYTES
) -> set[date | None]:
    """Compact fragmented day partitions into files of about `target_bytes`; return those days.

    A partition is skipped if it has enough data to fill all but one of its files to half the target
    size. Compacted data takes less space, so a partition may need a second pass. The job can be
    interrupted at any point without data loss.
    """
    compacted_days = set()
    is_fragmented = col("files") > 1 + col("bytes") / (target_bytes / 2)
    while fragmented := files_per_day(table).filter(is_fragmented).collect():
        file_counts = {
            day: math.ceil(size / target_bytes) for day, _, size in fragmented
        }
        table.rewrite_days(
            file_counts,
            partial(_repartition_by_file_count, table.partition_by[0], file_counts),
        )
        compacted_days |= file_counts.keys()
    return compacted_days


def _repartition_by_file_count(
    day: str, files: Mapping[date | None, int], rows: DataFrame
) -> DataFrame:
    """Spread each day's rows evenly over the number of dedicated partitions given in `files`."""
    counts = list(files.values())
    day_key = coalesce(col(day).cast("string"), lit(str(None)))
    day_index = (
        array_position(lit([str(key) for key in files]), day_key).cast("int") - 1
    )
    first_partition = get(lit(list(accumulate(counts, initial=0))), day_index)
    salt = pmod(xxhash64(monotonically_increasing_id()), get(lit(counts), day_index))
    with_partition_id = rows.withColumn("_file", (first_partition + salt).cast("int"))
    return with_partition_id.repartitionById(sum(counts), "_file").drop("_file")
