"""Tests that evaluate models on held-out stories or against labels not used in training."""

from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, explode, format_string, isnotnull, lit, sequence

from tests.builders import utc_timestamp, make_deliveries_df, make_df, make_story
from tests.comparison import assert_same_rows, to_row_tuples, sample_dir, select
from wirelake.functions.stories import story_text
from wirelake.models import categories, queries, segments, topics, volume
from wirelake.operators.dedup import deduplicate_stories
from wirelake.schemas import TEXT, columns
from wirelake.sources.inputs import read_input

LABELS_SQL = """
    SELECT uuid,
        CASE
            WHEN categories[1] IS NULL THEN 'unlabelled'
            WHEN extracted_at < '2025-03-31' THEN 'train'
            ELSE 'test'
        END,
        lower(categories[1])
    FROM stories
"""


@pytest.mark.parametrize(("sample", "margin"), [("sf0.01", 0.1), ("sf0.1", 0.25)])
def test_classifier_beats_majority_class_baseline_on_test_split(spark, sample, margin):
    result_pdf = queries.category_classifier(spark, sample_dir(sample)).toPandas()
    train_pdf, test_pdf = (
        result_pdf[result_pdf.split == split] for split in ("train", "test")
    )
    baseline_accuracy = (test_pdf.label == train_pdf.label.mode()[0]).mean()
    assert (test_pdf.label == test_pdf.predicted).mean() >= baseline_accuracy + margin
    assert set(result_pdf.predicted) <= set(train_pdf.label)


def test_saved_model_reproduces_predictions(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "model")
    result_df = queries.category_classifier(spark, awkward_dir, model_path=path)
    assert_same_rows(result_df.drop("predicted"), select(awkward_dir, LABELS_SQL))
    stories_df = deduplicate_stories(
        read_input(spark, awkward_dir, "story_archive"), story_text()
    )
    predictions_df = categories.predict_categories(stories_df, spark.read.parquet(path))
    compared_columns = ["uuid", "predicted"]
    assert_same_rows(
        predictions_df.select(*compared_columns),
        to_row_tuples(result_df.select(*compared_columns)),
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([], None), (["a"], "a"), (["a", "b", "b"], "b")]
)
def test_classifier_predicts_majority_class_with_empty_vocabulary(
    spark, labels, expected
):
    schema = columns(text=TEXT, label=TEXT)
    model = categories.train_category_model(
        make_df(spark, schema, [{"text": "", "label": label} for label in labels])
    )
    unseen_df = make_df(spark, schema, [{"text": "unseen"}])
    assert (
        categories.predict_categories(unseen_df, model, key="text").first().predicted
        == expected
    )


def test_classifier_does_not_truncate_labels_or_vocabulary(spark):
    label = (col("id") % 1200).cast("string")
    text = format_string("the a%s b%s c%s", label, label, label)
    stories_df = spark.range(4800).select(
        "id", label.alias("label"), text.alias("text")
    )
    model = categories.train_category_model(stories_df)
    assert model.select("word").distinct().count() == 3600 + 1
    predictions_df = categories.predict_categories(stories_df, model, "id")
    assert predictions_df.where("predicted = label").count() == 4800


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.1", None])
def test_four_segments_explain_most_of_the_variance(spark, awkward_dir, sample):
    data_dir = sample_dir(sample) if sample else awkward_dir
    result_df = queries.source_segments(spark, data_dir)
    features_sql = """
        SELECT source, count(*), count(*) FILTER (length(title) < 50) / count(*),
            count(*) FILTER (description IS NULL) / count(*)
        FROM stories WHERE source IS NOT NULL GROUP BY source
    """
    assert_same_rows(result_df.drop("segment"), select(data_dir, features_sql))
    sources_pdf = result_df.toPandas()
    features_pdf = sources_pdf[list(segments.STYLE_FEATURES)]
    inertia = (
        (
            (features_pdf - features_pdf.groupby(sources_pdf.segment).transform("mean"))
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.4 * ((features_pdf - features_pdf.mean()) ** 2).to_numpy().sum()
    assert set(sources_pdf.segment) == {0, 1, 2, 3}


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    deliveries_df = make_deliveries_df(
        spark,
        make_story("1", source="a"),
        make_story("2", source="b"),
        make_story("3", source="c", title=""),
    )
    segments_df = segments.segment_sources(
        segments.compute_style_features(deliveries_df)
    )
    assert_same_rows(
        segments_df.select("source", "segment"), [("a", 0), ("b", 0), ("c", 1)]
    )


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    arrivals_sql = "SELECT query_locale, query_language, extracted_date FROM stories"
    counts = Counter(select(sample_dir(sample), arrivals_sql))
    error = naive_error = 0
    for *edition, day, actual, forecast in to_row_tuples(
        queries.daily_volume_forecast(spark, sample_dir(sample))
    ):
        assert actual == counts[*edition, day]
        error += abs(actual - forecast)
        naive_error += abs(actual - counts[*edition, day - timedelta(7)])
    assert 0 < error <= naive_error


@pytest.mark.parametrize("first_day", [date(2025, 3, 4), date(2025, 3, 31)])
def test_future_data_does_not_leak_into_forecast(spark, awkward_dir, first_day):
    daily_df = volume.new_stories_per_day(
        read_input(spark, awkward_dir, "story_archive")
    )
    history_df = daily_df.where(col("day") < first_day)
    forecasts = to_row_tuples(
        volume.forecast_volume(daily_df, first_day).drop("actual_count")
    )
    assert_same_rows(
        volume.forecast_volume(history_df, first_day).drop("actual_count"), forecasts
    )
    assert (
        len(forecasts)
        == 7 * history_df.select("query_locale", "query_language").distinct().count()
    )
    assert all(0 <= row[-1] < float("inf") for row in forecasts)


def test_outlier_timestamp_does_not_lower_forecast(spark):
    recent_stories = [
        make_story(str(day), extracted_at=utc_timestamp(f"2025-03-{day}"))
        for day in range(10, 31)
    ]
    outlier = make_story(
        "old", extracted_at=utc_timestamp("1970-01-01"), query_locale="gb"
    )
    daily_df = volume.new_stories_per_day(
        make_deliveries_df(spark, *recent_stories, outlier)
    )
    forecasts_df = volume.forecast_volume(daily_df, date(2025, 3, 31)).select(
        "query_locale", "forecast"
    )
    assert_same_rows(forecasts_df, [("us", 1.0), ("gb", 0.0)] * 7)


def test_months_old_stories_have_small_nonzero_weight(spark):
    recent_stories = [
        make_story(str(day), extracted_at=utc_timestamp(f"2025-03-{day}"))
        for day in range(10, 31)
    ]
    old_story = make_story(
        "old", extracted_at=utc_timestamp("2024-12-01"), query_locale="gb"
    )
    daily_df = volume.new_stories_per_day(
        make_deliveries_df(spark, *recent_stories, old_story)
    )
    forecasts_df = volume.forecast_volume(daily_df, date(2025, 3, 31)).where(
        "query_locale = 'gb'"
    )
    assert [0 < row.forecast < 0.1 for row in forecasts_df.collect()] == [True] * 7


def test_all_stories_with_mentions_get_a_topic_with_large_vocabulary(spark):
    index = explode(sequence(lit(0), lit(2 * 51_000 - 1)))
    stories_df = make_deliveries_df(spark, make_story("x")).withColumn("n", index)
    keyword = format_string("name%d", col("n") % 51_000)
    overrides = {"uuid": col("n").cast("string"), "keywords": keyword}
    topics_df = topics.assign_topics(
        topics.find_mentions(stories_df.withColumns(overrides))
    )
    assert topics_df.where(isnotnull("topic")).count() == 2 * 51_000


def test_topics_cluster_by_category_not_language(spark):
    data_dir = sample_dir("sf0.1")
    ground_truth_sql = (
        "SELECT uuid, lower(categories[1]), coalesce(lower(language), '') FROM stories"
    )
    labels_by_uuid = {
        uuid: labels for uuid, *labels in select(data_dir, ground_truth_sql)
    }
    result_pdf = queries.story_topics(spark, data_dir).toPandas()
    assert sorted(result_pdf.uuid) == sorted(labels_by_uuid)
    result_pdf[["category", "language"]] = [
        labels_by_uuid[uuid] for uuid in result_pdf.uuid
    ]

    def compute_purity(column: str) -> float:
        sizes = result_pdf.groupby(["topic", column]).size()
        return sizes.groupby("topic").max().sum() / sizes.sum()

    assert compute_purity("category") >= 0.8
    assert (
        compute_purity("language")
        <= result_pdf.language.value_counts(normalize=True).max() + 0.02
    )


def test_spike_in_mentions_is_detected_as_event(spark):
    def make_story_on_day(day, uuid, **fields):
        return make_story(uuid, extracted_at=utc_timestamp(f"2025-03-{day}"), **fields)

    baseline_stories = [
        make_story_on_day(day, f"{names}{day}-{n}", keywords=names)
        for day in range(10, 30)
        for n, names in enumerate(["Ada,Bo", "Cy,Di"] * 3)
    ]
    spike_stories = [
        make_story_on_day(20, f"storm{n}", keywords="Storm") for n in range(25)
    ]
    edge_cases = [
        make_story_on_day(20, "in title", title="嵐 STORM"),
        make_story_on_day(20, "silent"),
        make_story_on_day(20, None),
    ]
    mentions = topics.find_mentions(
        make_deliveries_df(spark, *baseline_stories, *spike_stories, *edge_cases)
    )

    event_by_uuid = dict(topics.assign_events(mentions).collect())
    assert event_by_uuid == {
        row["uuid"]: "storm" for row in [*spike_stories, edge_cases[0]]
    }
    topic_by_uuid = {
        row.uuid: row.topic
        for row in topics.assign_topics(mentions, topics=5).collect()
    }
    assert (
        topic_by_uuid["Ada,Bo10-0"]
        == topic_by_uuid["Ada,Bo29-2"]
        != topic_by_uuid["Cy,Di10-1"]
    )
    assert topic_by_uuid["silent"] is None
