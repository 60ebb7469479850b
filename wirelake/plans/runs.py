"""End-to-end pipeline runs, from landed responses through bronze and silver to gold."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wirelake.errors import RunInterruptedError, VerificationError
from wirelake.lake import AppendTable, Lake, Table
from wirelake.operators.enrich import DEFAULT_ENRICHMENT_RULES, EnrichmentRules
from wirelake.operators.frames import fingerprint
from wirelake.plans.bronze import (
    append_new_stories,
    append_stories,
    reload_sources,
    reload_stories,
)
from wirelake.plans.catalogue import read_catalogue
from wirelake.plans.gold import rebuild_gold, refresh_gold
from wirelake.plans.silver import rebuild_silver, refresh_silver
from wirelake.session import run_concurrently
from wirelake.settings import UNFILTERED_FEED, FeedSettings

logger = logging.getLogger(__name__)


class Stage(StrEnum):
    """Pipeline stages, in execution order."""

    BRONZE = "bronze"
    SILVER = "silver"
    GOLD = "gold"


@dataclass(frozen=True)
class RunSummary:
    """The number of rows a run wrote to each of its four tables, or 0 for a skipped table."""

    stories_extracted: int
    sources_extracted: int
    stories_processed: int
    sources_aggregated: int

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the summary as a single-row DataFrame."""
        counts = [
            lit(count).cast("long").alias(name) for name, count in asdict(self).items()
        ]
        return spark.range(1, numPartitions=1).select(*counts)


def run_full_refresh(
    lake: Lake,
    story_responses: DataFrame,
    source_responses: DataFrame,
    settings: FeedSettings = UNFILTERED_FEED,
    rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES,
) -> RunSummary:
    """Overwrite both bronze tables from the responses, then rebuild silver and gold.

    If a feed has no records, its bronze table is left unchanged and downstream stages use the
    existing data. Invalid responses are quarantined; any other error is raised.
    """
    with _stage_context(lake, Stage.BRONZE):
        story_count, source_count = run_concurrently(
            lake.spark,
            partial(reload_stories, lake, story_responses, settings),
            partial(reload_sources, lake, source_responses, settings),
        )
    with _stage_context(lake, Stage.SILVER):
        silver_count = rebuild_silver(lake, read_catalogue(lake), rules)
    with _stage_context(lake, Stage.GOLD):
        gold_count = rebuild_gold(lake, rules.unknown_source)
    return RunSummary(story_count, source_count, silver_count, gold_count)


def run_daily_load(
    lake: Lake,
    story_responses: DataFrame,
    batch: str,
    settings: FeedSettings = UNFILTERED_FEED,
    rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES,
    *,
    source_responses: DataFrame | None = None,
    only_new: bool = False,
    stop_after: Stage | None = None,
) -> None:
    """Append a named batch to bronze, overwrite the affected silver partitions, and update gold.

    `source_responses` replace the catalogue, and `only_new` skips stories already in bronze.
    In either case, the resulting silver and gold match a full rebuild from bronze.

    The load is idempotent and resumable: rerunning it with the same batch name completes it without
    duplicates, because each stage derives its pending work from the lake. `stop_after` ends the run
    early with `RunInterruptedError`, for example to inspect a batch before it reaches silver.
    """
    append_fn = append_new_stories if only_new else append_stories
    bronze_tasks = [partial(append_fn, lake, story_responses, batch, settings)]
    if source_responses is not None:
        bronze_tasks.append(partial(reload_sources, lake, source_responses, settings))
    steps = {
        Stage.BRONZE: lambda: run_concurrently(lake.spark, *bronze_tasks),
        Stage.SILVER: lambda: refresh_silver(lake, read_catalogue(lake), rules),
        Stage.GOLD: lambda: refresh_gold(lake, rules.unknown_source),
    }
    for stage, step in steps.items():
        with _stage_context(lake, stage):
            step()
        if stage == stop_after != Stage.GOLD:
            raise RunInterruptedError(
                f"run {lake.audit.run_id} of batch {batch} stopped after {stage}"
            )


def table_fingerprints(lake: Lake) -> dict[str, tuple[int, int]]:
    """Return a content fingerprint for each of the four main tables, keyed by path."""

    def fingerprint_table(table: Table | AppendTable) -> tuple[str, tuple[int, int]]:
        return table.path, fingerprint(table.read())

    tables = [lake.bronze_stories, lake.bronze_sources, lake.silver, lake.gold]
    return dict(
        run_concurrently(
            lake.spark, *[partial(fingerprint_table, table) for table in tables]
        )
    )


@contextmanager
def leaving_rows_unchanged(lake: Lake) -> Iterator[None]:
    """Raise `VerificationError` if the wrapped block changes the rows of any main table."""
    before = table_fingerprints(lake)
    yield
    after = table_fingerprints(lake)
    if changed_paths := [path for path in before if before[path] != after[path]]:
        raise VerificationError(f"the rows of {', '.join(changed_paths)} have changed")


@contextmanager
def _stage_context(lake: Lake, stage: Stage) -> Iterator[None]:
    logger.info("run %s: %s stage", lake.audit.run_id, stage)
    try:
        yield
    except Exception as error:
        error.add_note(f"run {lake.audit.run_id} failed in its {stage} stage")
        raise
