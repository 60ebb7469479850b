"""Tests that the bronze-to-silver step does not shuffle story text columns."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import (
    utc_timestamp,
    make_catalogue_df,
    configured,
    list_data_files,
    make_deliveries_df,
    make_story,
)
from tests.comparison import assert_same_rows, to_row_tuples
from wirelake.lake import Lake
from wirelake.operators.dedup import keep_first
from wirelake.operators.enrich import (
    EnrichmentRules,
    MatchBy,
    enrich_stories,
    with_publication_day,
)
from wirelake.plans import bronze, in_place, silver
from wirelake.plans.firsts import track_first_deliveries

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def shuffled_columns(spark, monkeypatch, capsys):
    """Run a step with auto-broadcast joins disabled and return the columns its writes shuffle."""

    def with_explain(write):
        def explain_and_write(writer, *args, **options):
            writer._df.explain("formatted")
            write(writer, *args, **options)

        return explain_and_write

    def run(step, *args):
        no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        with monkeypatch.context() as patch, configured(spark, no_broadcast_conf):
            for name in ("save", "parquet"):
                patch.setattr(
                    DataFrameWriter, name, with_explain(getattr(DataFrameWriter, name))
                )
            step(*args)
        exchange_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))

    return run


@pytest.fixture
def saves(spark, monkeypatch):
    """Record the last DataFrame saved to each path and the maxPartitionBytes in effect."""
    saves_by_path = {}
    original_save = DataFrameWriter.save

    def record_and_save(writer, path, **options):
        saves_by_path[path] = writer._df, spark.conf.get(MAX_PARTITION_BYTES_KEY, None)
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", record_and_save)
    return saves_by_path


def shuffled_row_count(df):
    def count_shuffled(node):
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return count_shuffled(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            count_shuffled(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return count_shuffled(df._jdf.queryExecution().executedPlan().executedPlan())


def test_rebuild_shuffles_keys_but_not_text_columns(spark, lake, shuffled_columns):
    bronze.import_stories(
        lake,
        make_deliveries_df(
            spark, make_story("a"), make_story("a"), make_story("b", day=2)
        ),
    )
    shuffled = shuffled_columns(
        silver.rebuild_silver, lake, make_catalogue_df(spark, "a.test")
    )
    assert "uuid" in shuffled and shuffled.isdisjoint(
        {"title", "description", "snippet", "url"}
    )
    assert lake.silver.read().count() == len(list_data_files(lake.silver.location)) == 2


def test_refresh_shuffles_keys_but_not_text_columns(spark, lake, shuffled_columns):
    sources_df = make_catalogue_df(spark, "a.test")
    bronze.import_stories(
        lake,
        make_deliveries_df(
            spark, make_story("stays", day=1), make_story("moves", day=2)
        ),
    )
    silver.rebuild_silver(lake, sources_df)
    late_story = make_story("moves", day=1, extracted_at=utc_timestamp("2025-03-01"))
    lake.bronze_stories.append(
        with_publication_day(
            make_deliveries_df(spark, late_story, make_story("new", day=3))
        )
    )

    shuffled = shuffled_columns(silver.refresh_silver, lake, sources_df)
    assert "uuid" in shuffled and shuffled.isdisjoint(
        {"title", "description", "snippet", "url"}
    )
    actual_df = lake.silver.read().select("uuid", F.day("published_date"))
    assert_same_rows(actual_df, [("stays", 1), ("moves", 1), ("new", 3)])


@pytest.mark.parametrize(
    ("file_format", "bounds", "match_by"),
    [
        ("parquet", {}, MatchBy.DOMAIN),
        ("parquet", {"MAX_BROADCAST_SOURCES": 3}, MatchBy.DOMAIN),
        (
            "parquet",
            {"MAX_BROADCAST_SOURCES": 3, "MAX_BROADCAST_ROWS": 1},
            MatchBy.SOURCE_ID,
        ),
        ("orc", {"MAX_BROADCAST_SOURCES": 0}, MatchBy.DOMAIN),
    ],
)
def test_silver_is_independent_of_broadcast_limits(
    spark, tmp_path, monkeypatch, file_format, bounds, match_by
):
    for name, bound in bounds.items():
        monkeypatch.setattr(in_place, name, bound)
    lake = Lake(spark, tmp_path, file_format=file_format)
    rules = EnrichmentRules(match_by=match_by)
    sources_df = make_catalogue_df(
        spark, "a.test", "a.test", "b.test", "c.test", "c.test", {}
    )
    stories = [
        make_story(
            str(n % 250), f"{name}.test", (1, 2, None)[n % 3], source=name, position=n
        )
        for n, name in enumerate("aaaaaaabcx" * 40)
    ]
    edge_cases = [
        make_story(None),
        make_story(None),
        make_story("7", url=None, extracted_at=utc_timestamp("2025-03-01")),
    ]
    deliveries_df = make_deliveries_df(spark, *stories, *stories[:5], *edge_cases)
    bronze.import_stories(lake, deliveries_df)
    silver.rebuild_silver(lake, sources_df, rules)
    expected_df = enrich_stories(
        keep_first(with_publication_day(deliveries_df)), sources_df, rules
    )
    assert_same_rows(lake.silver.read(), to_row_tuples(expected_df))


def test_stories_from_hot_sources_are_not_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(in_place, "MAX_BROADCAST_SOURCES", 1)
    domain = when(col("id") % 10 == 0, "b.test").otherwise("a.test")
    stories_df = spark.range(400, numPartitions=4).select(
        "id", domain.alias("source_domain"), (col("id") % 2).alias("published_date")
    )
    joined_df = in_place.attach_in_place(
        stories_df, make_catalogue_df(spark, "a.test", "b.test"), MatchBy.DOMAIN
    )
    partition_counts_df = (
        joined_df.select("source_id", spark_partition_id())
        .distinct()
        .groupBy("source_id")
        .count()
    )
    assert_same_rows(partition_counts_df, [("a", 4), ("b", 1)])


def test_tracking_first_deliveries_does_not_shuffle_source_columns(
    spark, lake, shuffled_columns
):
    bronze.import_stories(
        lake,
        make_deliveries_df(
            spark, make_story("a"), make_story("a"), make_story("b", "b.test")
        ),
    )
    shuffled = shuffled_columns(
        track_first_deliveries, lake, lake.bronze_stories.batches()
    )
    assert "uuid" in shuffled and shuffled.isdisjoint(
        {"url", "source_domain", "story_source_id"}
    )
    first_deliveries_df = lake.silver_firsts.read().select("uuid", "source_domain")
    assert_same_rows(first_deliveries_df, [("a", "a.test"), ("b", "b.test")])


def test_incremental_batch_shuffles_only_changed_first_deliveries(spark, lake, saves):
    unchanged = [(str(n), 1 + n % 2) for n in range(500)]
    initial_stories = [
        make_story(uuid, day=day) for uuid, day in [*unchanged, ("moves", 1), (None, 3)]
    ]
    bronze.import_stories(lake, make_deliveries_df(spark, *initial_stories))
    track_first_deliveries(lake, lake.bronze_stories.batches())
    changed = [("moves", 2), (None, 1), ("new", 1)]
    late_stories = [
        make_story(uuid, day=day, extracted_at=utc_timestamp("2025-03-01"))
        for uuid, day in changed
    ]
    lake.bronze_stories.append(
        with_publication_day(make_deliveries_df(spark, *late_stories))
    )

    saves.clear()
    first_deliveries = track_first_deliveries(lake, lake.bronze_stories.batches())
    [(written_df, _)] = saves.values()
    assert 0 < shuffled_row_count(written_df) < 20
    assert_same_rows(
        first_deliveries.read().select("uuid", F.day("published_date")),
        unchanged + changed,
    )


@pytest.mark.parametrize(
    ("chosen", "split_size", "codec"),
    [
        ({}, "32m", "zstd"),
        ({MAX_PARTITION_BYTES_KEY: "1g"}, "1g", "zstd"),
        ({"spark.sql.parquet.compression.codec": "snappy"}, "32m", "snappy"),
    ],
)
def test_silver_write_uses_zstd_and_small_splits_unless_session_overrides(
    spark, lake, saves, chosen, split_size, codec
):
    with configured(spark, chosen):
        for uuid, build in (("a", silver.rebuild_silver), ("b", silver.refresh_silver)):
            lake.bronze_stories.append(
                with_publication_day(make_deliveries_df(spark, make_story(uuid)))
            )
            build(lake, make_catalogue_df(spark, "a.test"))
            assert saves.pop(lake.silver.location)[1] == split_size
            assert {
                name.split(".")[-2] for name in list_data_files(lake.silver.location)
            } == {codec}
            assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) == chosen.get(
                MAX_PARTITION_BYTES_KEY
            )
