"""Queries that train models on a directory of input tables. Each takes `(spark, data_dir)`."""

from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from wirelake.functions.stories import story_text
from wirelake.lake.scratch import materialize, scratch_path
from wirelake.models import categories, segments, topics, volume
from wirelake.operators.dedup import deduplicate_stories
from wirelake.session import run_concurrently
from wirelake.sources.inputs import read_input


def category_classifier(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = datetime(2025, 3, 31, tzinfo=UTC),
    model_path: str | None = None,
) -> DataFrame:
    """Train on labelled stories extracted before `train_before` and classify every story.

    The remaining labelled stories are held out as the `test` split. The model is saved as Parquet
    to `model_path`, which must not exist yet, or to scratch space by default.
    """
    archive = read_input(spark, data_dir, "story_archive")
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("extracted_at") < train_before, "train")
        .otherwise("test")
    )
    stories = materialize(
        deduplicate_stories(
            archive, story_text(), categories.primary_category()
        ).select("uuid", split.alias("split"), "label", "text")
    )
    model_path = model_path or scratch_path(spark, "category-model")
    trained_model = categories.train_category_model(
        stories.filter(col("split") == "train")
    )
    trained_model.write.parquet(model_path)
    model = spark.read.parquet(model_path)
    return categories.predict_categories(stories, model).drop("text")


def source_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sources into four segments by their short-title and missing-description rates."""
    features = segments.compute_style_features(
        read_input(spark, data_dir, "story_archive")
    )
    return segments.segment_sources(features)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 3, 31)
) -> DataFrame:
    """Return forecast and actual new story counts per edition for the week starting `first_day`."""
    daily_counts = volume.new_stories_per_day(
        read_input(spark, data_dir, "story_archive")
    )
    return volume.forecast_volume(daily_counts, first_day)


def story_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each story's topic and the news event it belongs to, if any."""
    mentions = topics.find_mentions(read_input(spark, data_dir, "story_archive"))
    topic_assignments, events = run_concurrently(
        spark,
        partial(topics.assign_topics, mentions),
        partial(topics.assign_events, mentions),
    )
    return topic_assignments.join(events, "uuid", "left")
