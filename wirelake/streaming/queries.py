"""Entry points that run each streaming job over all available data in a directory of input tables.

Every function takes `(spark, data_dir)`, runs in a scratch lake and returns the job's output table.
"""

from pyspark.sql import DataFrame, SparkSession

from wirelake.lake import Lake
from wirelake.schemas import DELIVERY_KEY, EDITION_KEY
from wirelake.sources.inputs import read_input, stream_input
from wirelake.streaming.layers import BronzeIngest, GoldCountsJob, NewStoriesJob
from wirelake.streaming.matching import FeedMatchJob, union_feed_streams
from wirelake.streaming.monitors import (
    FeedOutageMonitor,
    HourlyVolumeMonitor,
    SourceBurstMonitor,
)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze without a nightly job: responses are unnested and appended batch by batch."""
    lake = Lake.scratch(spark)
    BronzeIngest(lake).catch_up(stream_input(spark, data_dir, "story_responses"))
    return lake.bronze_stories.read().select(
        *DELIVERY_KEY,
        "extracted_at",
        *EDITION_KEY,
        "uuid",
        "title",
        "url",
        "published_date"
    )


def stream_new_stories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an append-only feed of new stories for alerting, with one silver row per uuid."""
    job = NewStoriesJob(
        Lake.scratch(spark), read_input(spark, data_dir, "source_catalogue")
    )
    job.catch_up(stream_input(spark, data_dir, "story_archive"))
    return job.table.read().select(
        "uuid",
        *DELIVERY_KEY,
        "is_short_title",
        "description",
        "source_domain",
        "source_name"
    )


def stream_gold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gold counts, correcting them when a late delivery changes a story's source."""
    job = GoldCountsJob(
        Lake.scratch(spark), read_input(spark, data_dir, "source_catalogue")
    )
    job.catch_up(stream_input(spark, data_dir, "story_archive"))
    return job.table.read()


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly metrics per edition to detect drops in volume or data quality."""
    job = HourlyVolumeMonitor(Lake.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "story_archive"))
    return job.table.read().drop(*job.table.partition_by)


def stream_source_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each source's deliveries using a 30-minute inactivity gap."""
    job = SourceBurstMonitor(Lake.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "story_archive"))
    return job.table.read().drop(*job.table.partition_by)


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log of feed service outages, including ongoing ones."""
    job = FeedOutageMonitor(Lake.scratch(spark))
    job.catch_up(stream_input(spark, data_dir, "story_responses"))
    return job.table.read().drop(*job.table.partition_by)


def stream_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join main and partner deliveries on URL within 24 hours to show which feed was first."""
    main_df = stream_input(spark, data_dir, "story_archive")
    partner_df = stream_input(spark, data_dir, "partner_stories")
    job = FeedMatchJob(Lake.scratch(spark))
    job.catch_up(union_feed_streams(main_df, partner_df))
    return job.table.read()
