from datetime import date
from random import Random

import pytest

from tests.builders import (
    utc_timestamp,
    make_catalogue_df,
    make_deliveries_df,
    corrupt_data_files,
    make_story,
)
from tests.comparison import assert_same_rows, to_row_tuples
from wirelake.lake import Table
from wirelake.operators.enrich import with_publication_day
from wirelake.plans import bronze, silver

EARLIER_EXTRACTION = {"extracted_at": utc_timestamp("2025-03-01")}


def march(day: int) -> date:
    return date(2025, 3, day)


def append(lake, *stories):
    lake.bronze_stories.append(
        with_publication_day(make_deliveries_df(lake.spark, *stories))
    )


def read_story_partitions(lake):
    return lake.silver.read().select("uuid", "published_date")


@pytest.fixture
def sources(spark):
    return make_catalogue_df(spark, "a.test")


def test_refresh_does_not_read_unaffected_bronze_partitions(spark, lake, sources):
    bronze.import_stories(
        lake,
        make_deliveries_df(
            spark, make_story("old", day=1), make_story("b", "b.test", 11)
        ),
    )
    silver.rebuild_silver(lake, sources)
    silver.refresh_silver(lake, sources)
    corrupt_data_files(lake.bronze_stories.location, except_in="2025-03-1")

    append(
        lake,
        make_story("old", day=12),
        make_story("old", day=12),
        make_story("new", day=12),
    )
    refreshed_days = silver.refresh_silver(
        lake, make_catalogue_df(spark, "a.test", "b.test")
    )
    assert refreshed_days == {march(11), march(12)}
    assert_same_rows(
        read_story_partitions(lake),
        [("old", march(1)), ("b", march(11)), ("new", march(12))],
    )


def test_refresh_recovers_pending_partitions_after_failed_silver_write(
    spark, lake, sources, monkeypatch
):
    bronze.import_stories(lake, make_deliveries_df(spark, make_story("moves", day=1)))
    silver.rebuild_silver(lake, sources)
    append(lake, make_story("moves", day=3))
    assert silver.refresh_silver(lake, sources) == set()
    append(lake, make_story("moves", day=2, **EARLIER_EXTRACTION))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "overwrite_days", None)
        silver.refresh_silver(lake, sources)

    silver.backfill_silver(lake, sources, march(1), march(3))
    assert_same_rows(read_story_partitions(lake), [("moves", march(1))])
    append(lake, make_story("new", day=4))
    assert silver.refresh_silver(lake.next_run(), sources) == {
        march(1),
        march(2),
        march(4),
    }
    assert_same_rows(
        read_story_partitions(lake), [("moves", march(2)), ("new", march(4))]
    )


def test_refresh_ignores_deliveries_from_before_bronze_reload(spark, lake, sources):
    for story in (
        make_story("returns", day=1, **EARLIER_EXTRACTION),
        make_story("other", day=2),
    ):
        bronze.import_stories(lake, make_deliveries_df(spark, story).drop("source"))
        assert silver.refresh_silver(lake, sources) is None
        assert silver.refresh_silver(lake, sources) == set()
    append(lake, make_story("returns", day=3))
    assert silver.refresh_silver(lake, sources) == {march(3)}
    assert_same_rows(
        read_story_partitions(lake), [("other", march(2)), ("returns", march(3))]
    )


def test_incremental_refresh_matches_full_rebuild_for_random_batches(lake, sources):
    rng = Random(0)

    def make_random_story():
        uuid = rng.choice([None, *"abcdefghijklmnop"])
        day = rng.choice([None, *range(1, 13)])
        return make_story(
            uuid, day=day, extracted_at=utc_timestamp(f"2025-03-0{rng.randint(1, 9)}")
        )

    refresh = silver.refresh_silver
    rebuild = silver.rebuild_silver
    for build in (refresh, refresh, rebuild, refresh, refresh):
        append(lake, *[make_random_story() for _ in range(8)])
        build(lake.next_run(), sources)
    refreshed_rows = to_row_tuples(lake.silver.read())
    rebuild(lake, sources)
    assert_same_rows(lake.silver.read(), refreshed_rows)
