"""Test streaming jobs on out-of-order edge-case data across micro-batches and restarts."""

import os
import shutil
from datetime import timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_response,
    utc_timestamp,
    read_audit_trail,
    make_catalogue_df,
    make_deliveries_df,
    make_delivery_rows,
    make_response_rows,
    make_responses_df,
    corrupt_data_files,
    make_story,
    write_rows,
)
from tests.comparison import assert_matches_sql, assert_same_rows, to_row_tuples, select
from wirelake.schemas import DELIVERED_STORY, STORY_RESPONSE
from wirelake.sources.inputs import INPUT_SCHEMAS, read_input
from wirelake.streaming import queries
from wirelake.streaming.job import watch_folder
from wirelake.streaming.layers import BronzeIngest, GoldCountsJob, NewStoriesJob
from wirelake.streaming.matching import FeedMatchJob, union_feed_streams
from wirelake.streaming.monitors import (
    FeedOutageMonitor,
    HourlyVolumeMonitor,
    SourceBurstMonitor,
)

NUM_BATCHES = 3


@pytest.fixture
def landing(spark, awkward_dir, tmp_path):
    """Return a function that streams an input table as several files, one per micro-batch."""

    def make_stream(table_name: str):
        rows = pq.read_table(Path(awkward_dir, f"{table_name}.parquet")).to_pylist()
        landing_dir = tmp_path / table_name
        schema = INPUT_SCHEMAS[table_name]
        for batch_index in range(NUM_BATCHES):
            write_rows(
                landing_dir / f"{batch_index}.parquet",
                schema,
                rows[batch_index::NUM_BATCHES],
            )
        return watch_folder(spark, str(landing_dir), schema, files_per_batch=1)

    return make_stream


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a new file of stories and runs a job to process it."""
    landing_dir = tmp_path / "delivered"
    file_counter = count()

    def write_and_process(job, *stories):
        write_rows(
            landing_dir / f"{next(file_counter)}.parquet",
            DELIVERED_STORY,
            make_delivery_rows(*stories),
        )
        query = job.start(watch_folder(spark, str(landing_dir), DELIVERED_STORY))
        query.awaitTermination()
        return query

    return write_and_process


def run_with_restart(lake, make_job, stream_df):
    """Fail a job between writing and committing its second micro-batch, then restart it."""
    failing_job = make_job(lake)
    original_apply = failing_job.apply

    def apply_then_fail(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id.endswith("-1"):
            raise RuntimeError("planned stop")

    failing_job.apply = apply_then_fail
    with pytest.raises(StreamingQueryException, match="planned stop"):
        failing_job.catch_up(stream_df)
    resumed_job = make_job(lake.next_run())
    resumed_job.catch_up(stream_df)
    return resumed_job


def process_batches(job, *batches):
    for batch_df in batches:
        job.apply(job.prepare(batch_df), f"batch-{job.lake.audit.next_write_no()}")
    return job.table.read()


def test_bronze_ingests_each_record_exactly_once(lake, landing, awkward_dir):
    run_with_restart(lake, BronzeIngest, landing("story_responses"))
    assert_same_rows(
        lake.bronze_stories.read().select("response_id", "position", "categories"),
        select(
            awkward_dir, "SELECT response_id, position, categories FROM landed_stories"
        ),
    )
    rejected_filter = (
        "origin_endpoint = 'top_stories' AND outcome NOT IN ('ok', 'empty')"
    )
    assert_same_rows(
        lake.rejected_stories.read().select("response_id", "outcome"),
        select(
            awkward_dir,
            f"SELECT response_id, outcome FROM responses WHERE {rejected_filter}",
        ),
    )
    assert len(read_audit_trail(lake)) == 2 * NUM_BATCHES


def test_ingests_file_with_old_modification_time(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    for uuid, modified_at in (
        ("fresh", utc_timestamp("2025-03-10")),
        ("restored", utc_timestamp("2020-01-01")),
    ):
        write_rows(
            landing_dir / f"{uuid}.parquet",
            STORY_RESPONSE,
            make_response_rows(make_response(make_story(uuid))),
        )
        os.utime(
            landing_dir / f"{uuid}.parquet",
            (modified_at.timestamp(), modified_at.timestamp()),
        )
        BronzeIngest(lake).catch_up(
            watch_folder(spark, str(landing_dir), STORY_RESPONSE)
        )
    assert_same_rows(
        lake.bronze_stories.read().select("uuid"), [("fresh",), ("restored",)]
    )


def test_deduplication_emits_one_input_row_per_story(spark, lake, landing, awkward_dir):
    catalogue_df = read_input(spark, awkward_dir, "source_catalogue")
    job = run_with_restart(
        lake,
        lambda run_lake: NewStoriesJob(run_lake, catalogue_df),
        landing("story_archive"),
    )
    compared_columns = [
        "uuid",
        "response_id",
        "position",
        "is_short_title",
        "description",
        "source_name",
    ]
    emitted_rows = to_row_tuples(job.table.read().select(*compared_columns))
    candidate_rows = select(
        awkward_dir,
        """SELECT uuid, response_id, position, coalesce(length(title) < 50, false),
            coalesce(description, 'Sin descripción'), domain
        FROM archived LEFT JOIN source_catalogue ON domain = source_domain
        WHERE uuid IS NOT NULL""",
    )
    assert set(emitted_rows) <= set(candidate_rows)
    assert sorted(row[0] for row in emitted_rows) == sorted(
        {row[0] for row in candidate_rows}
    )


def test_watermark_evicts_old_stories_from_state(spark, lake, awkward_dir, tmp_path):
    catalogue_df = read_input(spark, awkward_dir, "source_catalogue")
    job = NewStoriesJob(lake, catalogue_df, horizon="2 days")
    for batch_index, day_by_uuid in enumerate([{"a": 1}, {"a": 2, "b": 20}, {"a": 21}]):
        stories = [
            make_story(uuid, extracted_at=utc_timestamp(f"2025-03-{day:02d}"))
            for uuid, day in day_by_uuid.items()
        ]
        write_rows(
            tmp_path / "landing" / f"{batch_index}.parquet",
            DELIVERED_STORY,
            make_delivery_rows(*stories),
        )
        job.catch_up(watch_folder(spark, str(tmp_path / "landing"), DELIVERED_STORY))
    assert_same_rows(
        job.table.read().select("uuid", "extracted_at"),
        [
            ("a", utc_timestamp("2025-03-01")),
            ("b", utc_timestamp("2025-03-20")),
            ("a", utc_timestamp("2025-03-21")),
        ],
    )


def test_removes_source_when_late_row_reassigns_its_only_story(spark, lake, deliver):
    job = GoldCountsJob(lake, make_catalogue_df(spark, "a.test", "b.test", "c.test"))
    first_batch = [make_story("x", "a.test"), make_story(None, "c.test")]
    for stories in (
        first_batch,
        [make_story("x", "b.test", extracted_at=utc_timestamp("2025-03-01"))],
        first_batch,
    ):
        deliver(job, *stories)
    assert_same_rows(job.table.read(), [("b.test", 1), ("c.test", 0)])


def test_counts_new_and_duplicate_stories_without_reading_history(spark, lake, deliver):
    job = GoldCountsJob(lake, make_catalogue_df(spark, "a.test"))
    deliver(job, make_story("old"))
    corrupt_data_files(
        f"{lake.root}/state/{job.name}/first_deliveries", except_in="no folder"
    )
    deliver(
        job,
        make_story("old", "b.test", response_id=2),
        make_story("new", response_id=2),
    )
    assert_same_rows(job.table.read(), [("a.test", 2)])


@pytest.mark.parametrize("make_job", [NewStoriesJob, GoldCountsJob])
def test_rocksdb_state_has_one_row_per_story(spark, lake, deliver, make_job):
    job = make_job(lake, make_catalogue_df(spark, "a.test"))
    for _ in range(2):
        query = deliver(job, *[make_story("hot")] * 50, make_story("other"))
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 2
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_restart_fails_when_checkpoint_is_missing(spark, lake, deliver):
    job = NewStoriesJob(lake, make_catalogue_df(spark))
    deliver(job, make_story("a"))
    shutil.rmtree(Path(lake.root, "checkpoints"))
    with pytest.raises(StreamingQueryException, match="lost its checkpoint"):
        deliver(job, make_story("b"))


@pytest.mark.parametrize(
    ("make_job", "table", "query"),
    [
        (HourlyVolumeMonitor, "story_archive", queries.stream_hourly_volume),
        (SourceBurstMonitor, "story_archive", queries.stream_source_bursts),
        (FeedOutageMonitor, "story_responses", queries.stream_feed_outages),
    ],
)
def test_monitors_count_late_rows(lake, landing, awkward_dir, make_job, table, query):
    job = run_with_restart(lake, make_job, landing(table))
    assert_matches_sql(
        job.table.read().drop(*job.table.partition_by), query, awkward_dir
    )


def test_batch_reads_only_affected_partitions(spark, lake):
    def make_story_for_day(day):
        return make_story(
            "x",
            response_id=day,
            extracted_at=utc_timestamp(f"2025-03-{day}"),
            position=0,
        )

    job = HourlyVolumeMonitor(lake)
    process_batches(
        job, make_deliveries_df(spark, make_story_for_day(10), make_story_for_day(20))
    )
    corrupt_data_files(lake.root, except_in="2025-03-20")
    volume_df = process_batches(
        job,
        make_deliveries_df(
            spark, make_story_for_day(20), {**make_story_for_day(20), "position": 1}
        ),
    )
    assert_same_rows(
        volume_df.filter("extracted_date = '2025-03-20'").select("deliveries"), [(2,)]
    )


def test_late_delivery_merges_two_bursts_across_midnight(spark, lake):
    start = utc_timestamp("2025-03-10 23:30")
    first_df, middle_df, last_df = (
        make_deliveries_df(
            spark,
            make_story(
                "x",
                source="s",
                response_id=n,
                extracted_at=start + timedelta(minutes=n),
            ),
        )
        for n in (0, 30, 60)
    )
    job = SourceBurstMonitor(lake)
    assert process_batches(job, first_df, last_df, last_df).count() == 2
    bursts_df = process_batches(job, middle_df).select(
        "started_at", "ended_at", "deliveries"
    )
    assert_same_rows(bursts_df, [(start, utc_timestamp("2025-03-11 00:30"), 3)])


def test_late_success_splits_outage(spark, lake):
    def make_response_for_day(day, **overrides):
        return make_response(
            response_id=day, extracted_at=utc_timestamp(f"2025-03-0{day}"), **overrides
        )

    failures_df = make_responses_df(
        spark, *[make_response_for_day(day, http_status=None) for day in (1, 3, 4)]
    )
    outages_df = process_batches(
        FeedOutageMonitor(lake),
        failures_df,
        make_responses_df(spark, make_response_for_day(2)),
        failures_df,
    )
    assert_same_rows(
        outages_df.select("first_response_id", "failures", "recovered_at"),
        [(1, 1, utc_timestamp("2025-03-02")), (3, 2, None)],
    )


def test_matches_feeds_regardless_of_arrival_order(lake, landing, awkward_dir):
    feeds_df = union_feed_streams(landing("story_archive"), landing("partner_stories"))
    job = run_with_restart(lake, FeedMatchJob, feeds_df)
    assert_matches_sql(job.table.read(), queries.stream_feed_match, awkward_dir)
