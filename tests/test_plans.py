from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.builders import (
    make_response,
    utc_timestamp,
    read_audit_trail,
    make_catalogue_df,
    list_data_files,
    make_deliveries_df,
    with_failing_title,
    make_df,
    make_response_rows,
    make_responses_df,
    corrupt_data_files,
    make_story,
)
from tests.comparison import assert_same_rows, to_row_tuples
from wirelake.errors import (
    RunInterruptedError,
    SchemaError,
    TableStateError,
    VerificationError,
)
from wirelake.lake import AppendTable, VersionedTable
from wirelake.operators.enrich import (
    UNKNOWN_SOURCE,
    EnrichmentRules,
    with_publication_day,
)
from wirelake.plans import bronze, merges, runs, silver
from wirelake.plans.attempts import load_complete_extractions
from wirelake.plans.catalogue import (
    read_catalogue,
    read_sources_in_category,
    store_catalogue,
)
from wirelake.plans.compaction import compact_days, files_per_day
from wirelake.plans.gold import RunningCounts, read_gold, rebuild_gold
from wirelake.plans.quarantine import quarantine, validate_stories
from wirelake.schemas import PAGE_ATTEMPT

OUTAGE_RESPONSE = {"http_status": 503, "body": "Back soon"}


def march(day: int) -> date:
    return date(2025, 3, day)


@pytest.fixture
def two_stories(spark):
    return make_responses_df(
        spark,
        make_response(make_story("1", "example.com"), make_story("2", "example.org")),
        OUTAGE_RESPONSE,
    )


@pytest.fixture
def two_sources(spark):
    sources = [
        {"source_id": name, "domain": f"example.{name}"} for name in ("com", "org")
    ]
    return make_responses_df(spark, make_response(*sources))


def test_full_refresh_is_idempotent(lake, two_stories, two_sources):
    assert runs.run_full_refresh(lake, two_stories, two_sources) == runs.RunSummary(
        2, 2, 2, 2
    )
    second_run = lake.next_run()
    with runs.leaving_rows_unchanged(lake):
        runs.run_full_refresh(second_run, two_stories, two_sources)

    assert to_row_tuples(read_gold(lake)) == [("example.com", 1), ("example.org", 1)]
    rejected = lake.rejected_stories.read().select("outcome", "body")
    assert_same_rows(rejected, [("request_failed", "Back soon")])
    writes_per_run = lake.audit.read().groupBy("run_id").count()
    assert_same_rows(
        writes_per_run, [(lake.audit.run_id, 6), (second_run.audit.run_id, 5)]
    )

    with pytest.raises(VerificationError, match="gold"), runs.leaving_rows_unchanged(
        lake
    ):
        lake.gold.overwrite(
            lake.spark.sql("SELECT 'other' AS source_name, 1L AS story_count")
        )


def test_failed_feed_preserves_existing_table(spark, lake, two_sources):
    bronze.import_bronze(
        lake,
        make_deliveries_df(spark, make_story("old", "example.org")),
        make_catalogue_df(spark, "gone.test"),
    )
    summary = runs.run_full_refresh(
        lake, make_responses_df(spark, OUTAGE_RESPONSE, make_response()), two_sources
    )
    assert summary == runs.RunSummary(0, 2, 1, 1)
    assert to_row_tuples(read_gold(lake)) == [("example.org", 1)]
    assert [name for name, _, _ in read_audit_trail(lake)].count("top_stories") == 1


def test_first_run_without_catalogue_counts_all_stories_as_unknown(
    spark, lake, two_stories
):
    english_rules = EnrichmentRules(unknown_source="Unknown")
    runs.run_full_refresh(
        lake,
        two_stories,
        make_responses_df(spark, OUTAGE_RESPONSE),
        rules=english_rules,
    )
    assert to_row_tuples(read_gold(lake)) == [("Unknown", 2)]
    rebuild_gold(lake)
    assert to_row_tuples(read_gold(lake)) == [(UNKNOWN_SOURCE, 2)]


def test_empty_input_does_not_overwrite_silver_or_gold(spark, lake):
    sources = make_catalogue_df(spark, "a.test")
    empty_stories = with_publication_day(make_deliveries_df(spark))
    lake.gold.overwrite(spark.sql("SELECT 'earlier' AS source_name, 1L AS story_count"))
    silver.write_silver(lake, empty_stories, sources)
    assert rebuild_gold(lake) == 0
    assert to_row_tuples(read_gold(lake)) == [("earlier", 1)]

    silver.write_silver(
        lake, with_publication_day(make_deliveries_df(spark, make_story("a"))), sources
    )
    assert silver.write_silver(lake, empty_stories, sources) == 0
    assert lake.silver.read().count() == 1


def test_daily_load_resumes_after_interruption_and_failure(spark, lake):
    store_catalogue(lake, make_catalogue_df(spark, "a.test"))
    runs.run_daily_load(
        lake, make_responses_df(spark, make_response(make_story("a", day=1))), "monday"
    )
    responses = make_responses_df(
        spark,
        make_response(make_story("b", day=1), make_story("c", day=2)),
        OUTAGE_RESPONSE,
    )

    with pytest.raises(RunInterruptedError, match="after bronze"):
        runs.run_daily_load(
            lake.next_run(), responses, "tuesday", stop_after=runs.Stage.BRONZE
        )
    failing_rules = EnrichmentRules(
        extra_steps=[lambda df: with_failing_title(df, "c")]
    )
    with pytest.raises(Exception, match="failed in its silver stage"):
        runs.run_daily_load(lake.next_run(), responses, "tuesday", rules=failing_rules)
    with pytest.raises(TableStateError, match="half-written"):
        rebuild_gold(lake)
    runs.run_daily_load(lake.next_run(), responses, "tuesday")

    assert to_row_tuples(read_gold(lake)) == [("a.test", 3)]
    assert (
        lake.bronze_stories.read().count(),
        lake.rejected_stories.read().count(),
    ) == (3, 1)
    assert [
        write for write in read_audit_trail(lake) if write[0].startswith("top_stories")
    ] == [
        ("top_stories", "append", 1),
        ("top_stories_enriched", "overwrite", 1),
        ("top_stories", "append", 2),
        ("top_stories_enriched", "overwrite_days", 3),
    ]


def test_daily_load_matches_full_rebuild_after_catalogue_changes(spark, lake):
    domains = ["same", "added", "moved", "removed", "doubled"]
    stories = [
        make_story(name, f"{name}.test", day) for day, name in enumerate(domains, 1)
    ]
    duplicate = make_story("same", "moved.test", day=1)
    initial_domains = ["same.test", "moved.test", "removed.test", "doubled.test"]
    bronze.import_bronze(
        lake,
        make_deliveries_df(spark, *stories, duplicate),
        make_catalogue_df(spark, *initial_domains),
    )
    silver.rebuild_silver(lake, read_catalogue(lake))
    first_day_files = {
        name for name in list_data_files(lake.silver.location) if "03-01" in name
    }

    source_domains = [
        ("s", "same"),
        ("a", "added"),
        ("x", "moved"),
        ("d", "doubled"),
        ("d", "doubled"),
    ]
    catalogue_response = make_response(
        *[
            {"source_id": source_id, "domain": f"{name}.test"}
            for source_id, name in source_domains
        ]
    )
    responses = make_responses_df(
        spark,
        make_response(
            make_story("new", "added.test", day=9), make_story("same", day=8)
        ),
    )
    options = {
        "source_responses": make_responses_df(spark, catalogue_response),
        "only_new": True,
    }
    runs.run_daily_load(lake.next_run(), responses, "tuesday", **options)

    expected_counts = {
        "same.test": 1,
        "added.test": 2,
        "moved.test": 1,
        "doubled.test": 2,
    }
    assert dict(to_row_tuples(read_gold(lake))) == {
        **expected_counts,
        UNKNOWN_SOURCE: 1,
    }
    assert first_day_files <= list_data_files(lake.silver.location)
    with runs.leaving_rows_unchanged(lake):
        runs.run_daily_load(lake.next_run(), responses, "wednesday", **options)
        silver.rebuild_silver(lake, read_catalogue(lake))
        rebuild_gold(lake)


def test_daily_load_does_not_read_unaffected_silver_partitions(spark, lake):
    store_catalogue(lake, make_catalogue_df(spark, "a.test"))
    runs.run_daily_load(
        lake,
        make_responses_df(
            spark, make_response(make_story("a", day=1), make_story("b", day=2))
        ),
        "one",
    )
    corrupt_data_files(lake.silver.location, except_in="no folder")
    late_response = make_response(
        make_story("b", "b.test", day=3), extracted_at=utc_timestamp("2025-03-01")
    )
    runs.run_daily_load(lake.next_run(), make_responses_df(spark, late_response), "two")
    assert_same_rows(read_gold(lake), [("a.test", 1), (UNKNOWN_SOURCE, 1)])


def test_refresh_reverts_backfill_that_used_different_catalogue(spark, lake):
    bronze.import_stories(
        lake,
        make_deliveries_df(
            spark, make_story("a", day=1), make_story("b", "b.test", day=2)
        ),
    )
    silver.rebuild_silver(lake, make_catalogue_df(spark, "a.test"))
    silver.backfill_silver(lake, make_catalogue_df(spark), march(1), march(1))
    assert silver.refresh_silver(lake, make_catalogue_df(spark, "a.test")) == {march(1)}
    assert lake.silver.read().filter("source_name = 'a.test'").count() == 1


@pytest.mark.parametrize(
    "load", [bronze.reload_stories, bronze.reload_sources, bronze.append_new_stories]
)
def test_load_scans_response_bodies_once(spark, lake, two_stories, load):
    bodies_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            bodies_read.add(batch.num_rows)
            yield batch

    assert load(lake, two_stories.mapInArrow(count_rows, two_stories.schema)) == 2
    assert bodies_read.value == 2


def test_late_record_moves_story_and_drops_empty_partition(spark, lake):
    sources = make_catalogue_df(spark, "a.test")
    stories = [
        make_story("tie", day=1),
        make_story("moves", day=2),
        make_story("stays", day=3),
        make_story(None, day=4),
    ]
    bronze.import_stories(lake, make_deliveries_df(spark, *stories))
    silver.rebuild_silver(lake, sources)
    first_day_files = {
        name for name in list_data_files(lake.silver.location) if "03-01" in name
    }
    responses = make_responses_df(
        spark,
        make_response(make_story("tie", day=9), response_id=1),
        make_response(
            make_story("moves", day=3),
            make_story(None, day=None),
            extracted_at=utc_timestamp("2025-03-01"),
        ),
    )
    bronze.append_stories(lake, responses, "late")

    assert silver.refresh_silver(lake, sources) == {None, march(2), march(3), march(4)}
    assert_same_rows(
        lake.silver.read().select("uuid", "published_date"),
        [("tie", march(1)), ("moves", march(3)), ("stays", march(3)), (None, None)],
    )
    assert first_day_files <= list_data_files(lake.silver.location)
    assert not Path(lake.silver.location, "published_date=2025-03-02").exists()
    assert silver.refresh_silver(lake, sources) == set()


def test_refresh_handles_min_and_max_sentinel_dates(spark, lake):
    sources = make_catalogue_df(spark, "a.test")
    bronze.import_stories(lake, make_deliveries_df(spark, make_story("a")))
    silver.rebuild_silver(lake, sources)
    timestamps = [
        "0001-01-01T00:00:00+01:00",
        "0001-01-01T00:00:00+00:00",
        "9999-12-31T23:59:59-05:00",
    ]
    responses = make_responses_df(
        spark, make_response(*[make_story(ts, published_on=ts) for ts in timestamps])
    )
    bronze.append_stories(lake, responses, "placeholders")
    assert silver.refresh_silver(lake, sources) == {None, date.min}
    assert lake.silver.read().count() == 4


def test_refresh_repairs_partitions_from_failed_backfill(spark, lake):
    sources = make_catalogue_df(spark, "a.test")
    bronze.import_stories(lake, make_deliveries_df(spark, make_story("a", day=1)))
    silver.rebuild_silver(lake, sources)
    failing_rules = EnrichmentRules(
        extra_steps=[lambda df: with_failing_title(df, "a")]
    )
    with pytest.raises(Exception, match="planned failure"):
        silver.backfill_silver(lake, sources, march(1), march(1), failing_rules)
    bronze.append_stories(
        lake,
        make_responses_df(spark, make_response(make_story("b", day=2))),
        "next-day",
    )
    assert silver.refresh_silver(lake, sources) == {march(1), march(2)}
    assert lake.silver.read().count() == 2


def test_silver_is_fully_rebuilt_after_bronze_overwrite(spark, lake):
    sources = make_catalogue_df(spark, "a.test")
    bronze.import_stories(lake, make_deliveries_df(spark, make_story("old", day=1)))
    silver.rebuild_silver(lake, sources)
    bronze.import_stories(lake, make_deliveries_df(spark, make_story("new", day=2)))
    with pytest.raises(TableStateError, match="rebuild it first"):
        silver.backfill_silver(lake, sources, march(1), march(2))
    assert silver.refresh_silver(lake, sources) is None
    assert_same_rows(lake.silver.read().select("uuid"), [("new",)])


def test_daily_batches_are_appended_once_and_empty_ones_skipped(spark, lake):
    responses = make_responses_df(
        spark,
        make_response(
            make_story("a"),
            make_story("a"),
            extracted_at=utc_timestamp("2025-03-10 23:59:59.999999"),
        ),
        make_response(make_story("a"), extracted_at=utc_timestamp("2025-03-11")),
        make_response(extracted_at=utc_timestamp("2025-03-12")),
    )
    for _ in range(2):
        counts = bronze.append_daily_batches(lake.next_run(), responses, "week")
        assert counts == {march(10): 2, march(11): 1, march(12): 0}
    assert sorted(read_audit_trail(lake)) == [
        ("top_stories", "append", 1),
        ("top_stories", "append", 2),
    ]


def test_append_new_stories_is_idempotent(spark, lake):
    bronze.append_new_stories(
        lake, make_responses_df(spark, make_response(make_story("a")))
    )
    files_before = list_data_files(lake.bronze_stories.location)
    responses = make_responses_df(
        spark,
        make_response(
            make_story("a"), make_story("A"), make_story(None), make_story(None)
        ),
    )
    assert [
        bronze.append_new_stories(lake.next_run(), responses) for _ in range(2)
    ] == [2, 0]
    assert_same_rows(
        lake.bronze_stories.read().select("uuid"), [("a",), ("A",), (None,)]
    )
    assert files_before < list_data_files(lake.bronze_stories.location)
    assert len(read_audit_trail(lake)) == 2


def test_extraction_is_loaded_once_when_late_retry_completes_it(spark, lake):
    def make_attempts_df(*responses):
        defaults = dict(
            origin_endpoint="top_stories",
            query_limit=2,
            requested_at=utc_timestamp("2025-03-11"),
        )
        return make_df(
            spark,
            PAGE_ATTEMPT,
            make_response_rows(*[defaults | row for row in responses]),
        )

    incomplete = make_attempts_df(
        OUTAGE_RESPONSE,
        make_response(make_story("c"), page=2),
        make_response(make_story("too late"), page=2),
    )
    retry = make_attempts_df(
        make_response(make_story("a"), make_story("b"), response_id=7)
    )
    load_complete_extractions(lake, incomplete)
    assert lake.bronze_stories.read().isEmpty()

    for attempts in (retry, retry, incomplete):
        load_complete_extractions(lake.next_run(), attempts)
    assert_same_rows(
        lake.bronze_stories.read().select("uuid"), [("a",), ("b",), ("c",)]
    )
    assert_same_rows(
        lake.cut_extractions.read().select("reason"), [("page_not_delivered",)]
    )
    assert lake.rejected_stories.read().count() == 1


def test_only_newer_complete_reload_replaces_edition_sources(spark, lake):
    def reload_sources(day, *source_ids):
        response = make_response(
            *[{"source_id": source_id} for source_id in source_ids],
            origin_endpoint="sources",
        )
        timestamps = dict.fromkeys(
            ["extracted_at", "requested_at"], utc_timestamp(f"2025-03-{day}")
        )
        rows = make_response_rows(
            {**response, **timestamps, "query_limit": 2, "response_id": day}
        )
        load_complete_extractions(lake.next_run(), make_df(spark, PAGE_ATTEMPT, rows))
        return sorted(row.source_id for row in read_catalogue(lake).collect())

    edition_sources = [
        {"source_id": locale, "locale": locale, "language": "en"}
        for locale in ("us", "gb")
    ]
    store_catalogue(lake, make_catalogue_df(spark, *edition_sources))
    assert reload_sources(20, "new") == ["gb", "new"]
    assert (
        reload_sources(21, "cut", "off")
        == reload_sources(22)
        == reload_sources(19, "older")
        == ["gb", "new"]
    )


def test_compaction_is_transparent_to_readers(spark, lake):
    table = lake.bronze_stories
    sources = make_catalogue_df(spark, "a.test")

    def append_batch(batch_id, *days):
        stories = [make_story(f"{batch_id}{day}", day=day) for day in days]
        bronze.append_stories(
            lake, make_responses_df(spark, make_response(*stories)), batch_id
        )

    append_batch("monday", 1, 2, None)
    silver.rebuild_silver(lake, sources)
    append_batch("tuesday", 2, None, None)
    rows_before = to_row_tuples(table.read())
    first_day_files = {
        name for name in list_data_files(table.location) if "03-01" in name
    }

    assert compact_days(table) == {march(2), None}
    assert compact_days(table) == set()
    assert (
        first_day_files <= list_data_files(table.location)
        and len(list_data_files(table.location)) == 3
    )
    assert_same_rows(table.read(), rows_before)
    assert (
        table.read_batch("monday").count() == table.read(before="tuesday").count() == 3
    )
    assert silver.refresh_silver(lake, sources) == {march(2), None}

    append_batch("tuesday", 2)
    append_batch("wednesday", 2)
    next_run_table = lake.next_run().bronze_stories
    assert compact_days(next_run_table) == {march(2)}
    assert (
        next_run_table.read().count() == 7
        and len(next_run_table.superseded_folders()) == 2
    )
    assert [
        row_count for _, mode, row_count in read_audit_trail(lake) if mode == "compact"
    ] == [5, 3]


def test_compaction_splits_large_partition_by_target_file_size(spark, lake):
    table = AppendTable(lake, "bronze/digests", ["day"])
    for start in range(0, 8000, 1000):
        ids = spark.range(start, start + 1000)
        table.append(
            ids.selectExpr("md5(string(id)) AS digest", "DATE '2025-01-01' AS day")
        )
    compact_days(table, target_bytes=100_000)
    assert_same_rows(
        files_per_day(table).select("day", "files"), [(date(2025, 1, 1), 3)]
    )
    assert table.read().distinct().count() == 8000


def test_date_range_filter_prunes_partitions(spark, lake):
    stories = [make_story(str(day), day=day) for day in (9, 10, 12, None)]
    bronze.import_stories(lake, make_deliveries_df(spark, *stories))
    corrupt_data_files(lake.bronze_stories.location, except_in="2025-03-1")
    result = bronze.read_stories_published_between(lake, march(10), march(12))
    assert_same_rows(result.select("uuid"), [("10",), ("12",)])


def test_category_filter_prunes_partitions(spark, lake):
    category_lists = [["arts", "é"], ["é", "é"], ["arts"], ["e"], [], None]
    store_catalogue(
        lake,
        make_catalogue_df(
            spark, *[{"categories": categories} for categories in category_lists]
        ),
    )
    assert len(list_data_files(lake.bronze_sources.location)) == len(category_lists)
    corrupt_data_files(lake.bronze_sources.location, except_in="u00E9")
    result = read_sources_in_category(lake, "é")
    assert_same_rows(result.select("categories"), [(["arts", "é"],), (["é", "é"],)])


def test_catalogue_without_categories_is_stored_unpartitioned(spark, lake):
    store_catalogue(lake, make_catalogue_df(spark, {"categories": ["arts"]}))
    store_catalogue(lake, make_catalogue_df(spark, "a.test").drop("categories"))
    assert not any(
        path.is_dir() for path in Path(lake.bronze_sources.location).iterdir()
    )
    assert_same_rows(read_catalogue(lake).select("domain"), [("a.test",)])


def test_quarantine_distinguishes_responses_with_reused_id(spark, lake):
    for day in ("2025-03-10", "2025-03-11", "2025-03-11"):
        quarantine(
            lake.rejected_stories,
            make_responses_df(
                spark, {**OUTAGE_RESPONSE, "extracted_at": utc_timestamp(day)}
            ),
        )
    assert lake.rejected_stories.read().count() == 2


def test_validation_splits_valid_and_invalid_stories(spark, lake):
    stories = make_deliveries_df(
        spark, make_story("a", title="\t"), {"uuid": "", "title": " ", "url": "a.test"}
    )
    valid, invalid = validate_stories(lake, stories, "monday")
    assert_same_rows(valid, to_row_tuples(stories)[:1])
    assert_same_rows(
        invalid, [(*to_row_tuples(stories)[1], "no_uuid,no_title,no_domain,no_time")]
    )
    with pytest.raises(SchemaError, match="description"):
        validate_stories(lake, stories.drop("description"), "tuesday")


def test_running_counts_add_each_story_once_after_failed_publish(
    spark, lake, monkeypatch
):
    sources = make_catalogue_df(spark, "a.test", "a.test")
    RunningCounts(lake).add(make_deliveries_df(spark, make_story("a")), sources)
    batch = make_deliveries_df(
        spark,
        make_story("a"),
        make_story("b"),
        make_story("c", "c.test"),
        make_story(None),
    )
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(VersionedTable, "publish", None)
        RunningCounts(lake.next_run()).add(batch, sources)
    for _ in range(2):
        RunningCounts(lake.next_run()).add(batch, sources)
    assert_same_rows(
        RunningCounts(lake).counts.read(), [("a.test", 4), (UNKNOWN_SOURCE, 1)]
    )
    assert len(read_audit_trail(lake)) == 4


def test_upsert_updates_story_only_from_newer_extraction(spark, lake):
    def upsert(*stories):
        return merges.upsert_stories(
            lake, with_publication_day(make_deliveries_df(spark, *stories))
        )

    upsert(make_story("a", day=1, title="old"), make_story("b", day=2, title="old"))
    newer_story = make_story("a", day=None, extracted_at=utc_timestamp("2025-03-11"))
    batch = [
        newer_story,
        make_story("b", title="as old", response_id=9),
        make_story("c", title="new"),
        make_story(None),
    ]
    assert_same_rows(upsert(*batch), [("a", "updated"), ("c", "inserted")])
    table = merges.latest_stories(lake)
    files_before = list_data_files(table.location)

    assert upsert(*batch).isEmpty()
    assert list_data_files(table.location) == files_before
    assert sum("03-02" in name for name in files_before) == 1
    titles = table.read().select("uuid", "title")
    assert_same_rows(titles, [("a", None), ("b", "old"), ("c", "new")])


def test_upsert_sources_is_idempotent(spark, lake):
    table = merges.known_sources(lake)
    table.publish(
        make_catalogue_df(spark, "a.test", "again.test", "b.test", "b.test", {})
    )
    responses = make_responses_df(
        spark,
        make_response({"source_id": "a"}, {"domain": "nameless.test"}),
        OUTAGE_RESPONSE,
    )
    for _ in range(2):
        merges.upsert_sources(lake.next_run(), responses)
        assert_same_rows(
            table.read().select("source_id", "domain"),
            [("a", None), ("b", "b.test"), ("b", "b.test"), (None, None)],
        )
    sources_without_id = AppendTable(lake, "quarantine/feed/sources_without_id").read()
    assert_same_rows(sources_without_id.select("domain"), [("nameless.test",)])
    assert (
        lake.rejected_sources.read().filter(col("outcome") == "request_failed").count()
        == 1
    )
