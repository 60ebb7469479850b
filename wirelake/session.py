"""Helpers for creating a Spark session and sharing it between independent steps."""

import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Streaming state holds one key per story, which grows too large for the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Sorting stories takes about 6x their on-disk size, so a 32 MB split needs about 200 MB of memory.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}

# Performance tuning for data volume and skew. These settings never affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this encoding has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A response body can be 100 KB, so the default batch size of 4096 rows uses too much memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.session.timeZone": "UTC",
}

# These take effect only when a session starts.
_STARTUP_SETTINGS = {
    # A run consists of many short jobs, so plan construction and codegen overhead matter.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_STEPS = 6

_STREAM_START_LOCK = Lock()


def build_session(
    app_name: str = "wirelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Build a session with the recommended settings. By default, `spark-submit` sets the master."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_recommended_settings(spark)
    return spark


def apply_recommended_settings(spark: SparkSession) -> None:
    """Apply `RECOMMENDED_SETTINGS` without overriding explicitly configured values."""
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for streams started in this context, unless a state store is already set."""
    with _STREAM_START_LOCK, _temporary_defaults(spark, _ROCKSDB_STATE_SETTINGS):
        yield


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size, unless already set, so tasks can sort in memory."""
    return _temporary_defaults(spark, _SMALL_SPLIT_SETTINGS)


@contextmanager
def _temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for local mode."""
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        # Directory creation dominates local write time, so use all cores even for small writes.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Listing local directories on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        # A single user needs no artifact isolation, and generated code loads faster without it.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(
        master=f"local[{cores}]", settings={**local_settings, **(settings or {})}
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small writes do not leave the cluster idle.

    Results are returned in step order. If a step fails, its exception is raised after the other
    steps finish.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
