"""Bronze layer: raw feed records with lineage columns."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wirelake.functions.stories import extracted_date
from wirelake.lake import Lake
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import keep_first
from wirelake.operators.enrich import with_publication_day
from wirelake.operators.frames import distinct_days, in_days
from wirelake.operators.joins import null_safe_join, prefilter_by_keys
from wirelake.plans.catalogue import store_catalogue
from wirelake.plans.quarantine import load_with_quarantine
from wirelake.session import Result, run_concurrently
from wirelake.settings import UNFILTERED_FEED, FeedSettings
from wirelake.sources.feed import (
    filter_responses_by_edition,
    source_records,
    story_records,
)


def import_stories(lake: Lake, deliveries: DataFrame) -> int:
    """Overwrite bronze with stories that were already unnested elsewhere."""
    return lake.bronze_stories.overwrite(with_publication_day(deliveries))


def import_bronze(lake: Lake, deliveries: DataFrame, sources: DataFrame) -> None:
    """Bootstrap a lake from stories and a catalogue that were loaded elsewhere."""
    run_concurrently(
        lake.spark,
        partial(import_stories, lake, deliveries),
        partial(store_catalogue, lake, sources),
    )


def reload_stories(
    lake: Lake, responses: DataFrame, settings: FeedSettings = UNFILTERED_FEED
) -> int:
    """Overwrite bronze stories with the responses' records, unless there are none."""
    return _load_stories(lake, responses, settings, lake.bronze_stories.overwrite)


def reload_sources(
    lake: Lake, responses: DataFrame, settings: FeedSettings = UNFILTERED_FEED
) -> int:
    """Overwrite the catalogue with the responses' records, unless there are none."""

    def write_sources(parsed: DataFrame) -> int:
        return store_catalogue(lake, source_records(parsed, settings))

    return load_with_quarantine(
        lake.rejected_sources, responses, settings.source_record, write_sources
    )


def append_stories(
    lake: Lake,
    responses: DataFrame,
    batch: str,
    settings: FeedSettings = UNFILTERED_FEED,
) -> int:
    """Append all the responses' records as the named batch. Idempotent per batch name."""
    append = partial(lake.bronze_stories.append, batch=batch)
    return _load_stories(lake, responses, settings, append, batch)


def append_daily_batches(
    lake: Lake, responses: DataFrame, load: str
) -> dict[date, int]:
    """Append the responses' records using `append_by_extraction_day`; return row counts per day."""
    append = partial(append_by_extraction_day, lake, load=load)
    zero_counts = dict.fromkeys(distinct_days(responses, extracted_date()), 0)
    return zero_counts | _load_stories(lake, responses, UNFILTERED_FEED, append, load)


def append_by_extraction_day(
    lake: Lake, stories: DataFrame, load: str
) -> dict[date, int]:
    """Append dated stories as one batch per UTC extraction day; return row counts per day.

    Batch names combine `load` and the day, so an interrupted load resumes with the missing days,
    while late-arriving stories for the same day can be appended under another `load`. The stories
    are partitioned by day once, so the work does not grow with the number of days.
    """
    partitioned = materialize(
        stories.withColumn("batch_day", extracted_date()), "batch_day"
    )

    def append_day(day: date) -> int:
        daily_stories = partitioned.filter(in_days("batch_day", [day])).drop(
            "batch_day"
        )
        return lake.bronze_stories.append(daily_stories, f"{load}-{day}")

    lake.bronze_stories.declare(stories.schema)
    days = distinct_days(partitioned, "batch_day")
    counts = run_concurrently(lake.spark, *[partial(append_day, day) for day in days])
    return dict(zip(days, counts, strict=True))


def append_new_stories(
    lake: Lake,
    responses: DataFrame,
    batch: str | None = None,
    settings: FeedSettings = UNFILTERED_FEED,
) -> int:
    """Append the first record of each uuid not yet in bronze, treating null uuids as equal.

    New records are identified by uuid rather than a high-water mark, so a late-arriving response
    still adds its stories. Only the uuid column of the existing table is read.
    """

    def append_new(stories: DataFrame) -> int:
        bronze = lake.bronze_stories
        new_stories = keep_first(stories)
        if bronze.exists():
            existing = prefilter_by_keys(
                bronze.read().select("uuid"), stories, "uuid"
            ).distinct()
            new_stories = null_safe_join(new_stories, existing, ["uuid"], "left_anti")
        return bronze.append(new_stories, batch, probe=stories)

    return _load_stories(lake, responses, settings, append_new, batch)


def read_stories_published_between(
    lake: Lake, first_day: date, last_day: date
) -> DataFrame:
    """Read bronze stories in an inclusive publication date range, pruning other partitions."""
    return lake.bronze_stories.read().filter(
        col("published_date").between(first_day, last_day)
    )


def _load_stories(
    lake: Lake,
    responses: DataFrame,
    settings: FeedSettings,
    write: Callable[[DataFrame], Result],
    batch: str | None = None,
) -> Result:
    """Pass the stories selected by `settings` to `write`, and quarantine invalid responses."""
    return load_with_quarantine(
        lake.rejected_stories,
        filter_responses_by_edition(responses, settings),
        settings.story_record,
        lambda parsed: write(story_records(parsed, settings)),
        batch,
    )
