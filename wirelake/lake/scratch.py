"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wirelake.errors import WirelakeError
from wirelake.lake.files import HadoopFileSystem

_scratch_dirs: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise WirelakeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wirelake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _scratch_dirs:
        _scratch_dirs[key] = HadoopFileSystem(
            spark, checkpoint_dir
        ).make_temporary_folder(checkpoint_dir, "wirelake")
    return f"{_scratch_dirs[key]}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a cache, the result survives executor loss. Its size is also known, so Spark can choose
    between a broadcast join and a shuffle join before reading the other side.
    With `partition_by`, filters on that column benefit from partition pruning.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also compute aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def materialized_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files on context exit, for long-running applications."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with HadoopFileSystem(spark, checkpoint_dir).temporary_folder(
        checkpoint_dir, "wirelake"
    ) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")
