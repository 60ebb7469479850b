"""K-means segmentation of sources by editorial style."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    count_if,
    isnotnull,
)

from wirelake.functions.stories import is_short_title, is_description_missing
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import deduplicate_stories
from wirelake.session import run_concurrently

STYLE_FEATURES = ("short_title_share", "no_description_share")


def compute_style_features(deliveries: DataFrame) -> DataFrame:
    """Compute each feed source's story count and its short-title and missing-description rates."""
    return (
        deduplicate_stories(
            deliveries, "source", is_short_title(), is_description_missing()
        )
        .filter(isnotnull("source"))
        .groupBy("source")
        .agg(
            count("*").alias("story_count"),
            (count_if("is_short_title") / count("*")).alias("short_title_share"),
            (count_if("lacks_description") / count("*")).alias("no_description_share"),
        )
    )


def segment_sources(
    features: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Add a zero-based `segment` to each source by running k-means on `STYLE_FEATURES`.

    Many sources share a feature vector, so distinct vectors are clustered, weighted by source
    count. K-means can converge to a poor local optimum, so the best of `num_runs` fits is used.
    """
    features = materialize(features)
    points = materialize(features.groupBy(*STYLE_FEATURES).count())
    centres = sorted(
        tuple(point) for point in points.select(*STYLE_FEATURES).take(num_segments + 1)
    )
    if len(centres) > num_segments:
        weighted_points = points.withColumn(
            "features", array_to_vector(array(*STYLE_FEATURES))
        )
        fit_jobs = [
            partial(
                KMeans(k=num_segments, weightCol="count", seed=seed).fit,
                weighted_points,
            )
            for seed in range(num_runs)
        ]
        best_model = max(
            run_concurrently(features.sparkSession, *fit_jobs), key=_score_clustering
        )
        centres = sorted(
            tuple(centre.tolist()) for centre in best_model.clusterCenters()
        )
    distances = [
        sum(
            (col(name) - value) ** 2
            for name, value in zip(STYLE_FEATURES, centre, strict=True)
        )
        for centre in centres
    ]
    distance_array = array(*distances).cast("array<double>")
    nearest = array_position(distance_array, array_min(distance_array)) - 1
    return features.withColumn("segment", nearest.cast("int"))


def _score_clustering(model: KMeansModel) -> tuple[int, float]:
    """Score a model by its number of non-empty clusters, breaking ties by lowest training cost."""
    return (
        sum(size > 0 for size in model.summary.clusterSizes),
        -model.summary.trainingCost,
    )
