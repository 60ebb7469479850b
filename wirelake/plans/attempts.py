"""Load paginated, retried extractions into bronze once they are complete.

The first valid response is used for each page. An extraction is complete when its pages are
contiguous from 1, each has a valid response, and the last has fewer records than requested.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.types import StructType

from wirelake.lake import AppendTable, Lake
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import keep_first, keep_last
from wirelake.operators.frames import union_all
from wirelake.operators.joins import skew_lookup_join
from wirelake.plans.catalogue import read_catalogue, store_catalogue
from wirelake.plans.quarantine import load_with_quarantine, quarantine_rows
from wirelake.schemas import (
    EDITION_KEY,
    EXTRACTION_KEY,
    SOURCES_ENDPOINT,
    STORIES_ENDPOINT,
    SOURCE_WITH_EXTRA_KEYS,
    STORY_WITH_EXTRA_KEYS,
)
from wirelake.session import run_concurrently
from wirelake.sources.feed import story_records
from wirelake.sources.responses import (
    is_valid_response,
    get_response_outcomes,
    unnest_records,
)


def load_complete_extractions(lake: Lake, attempts: DataFrame) -> DataFrame:
    """Land the attempts, load complete extractions, and return the `get_extraction_states` result.

    Earlier attempts of the same extractions are included, so a late retry can be loaded separately.
    The stories of each complete extraction are appended to bronze once, and an edition's sources
    are replaced only by a newer, complete, non-empty reload. Invalid responses and incomplete
    extractions are quarantined.
    """
    quarantine_rows(lake.landed_attempts, attempts, ["response_id"])
    related_attempts = _filter_by_extractions(lake.landed_attempts.read(), attempts)

    def load(
        endpoint: str,
        quarantine_table: AppendTable,
        record_schema: StructType,
        write: Callable[[Lake, DataFrame], int],
    ) -> DataFrame:
        def write_complete(parsed: DataFrame) -> DataFrame:
            pages = materialize(select_response_per_page(parsed))
            states = materialize(get_extraction_states(pages))
            complete_pages = _filter_by_extractions(
                pages, states.filter(isnull("reason"))
            )
            write(lake, parsed.join(complete_pages, "response_id", "left_semi"))
            return states

        responses = related_attempts.filter(col("origin_endpoint") == endpoint)
        return load_with_quarantine(
            quarantine_table, responses, record_schema, write_complete
        )

    load_stories = partial(
        load,
        STORIES_ENDPOINT,
        lake.rejected_stories,
        STORY_WITH_EXTRA_KEYS,
        _append_stories,
    )
    load_sources = partial(
        load,
        SOURCES_ENDPOINT,
        lake.rejected_sources,
        SOURCE_WITH_EXTRA_KEYS,
        _replace_sources,
    )
    states = union_all(run_concurrently(lake.spark, load_stories, load_sources))
    incomplete = states.filter(isnotnull("reason"))
    quarantine_rows(lake.cut_extractions, incomplete, incomplete.columns)
    return states


def select_response_per_page(attempts: DataFrame) -> DataFrame:
    """Return the first valid response per requested page, falling back to an invalid one."""
    order = [~is_valid_response(), "requested_at", "response_id"]
    return keep_first(
        get_response_outcomes(attempts).drop("body"), [*EXTRACTION_KEY, "page"], order
    )


def get_extraction_states(pages: DataFrame) -> DataFrame:
    """Return each extraction's `last_page` and the `reason` it is incomplete (null if complete)."""
    is_partial_page = col("record_count") < col("query_limit")
    reason = (
        when((F.min("page") != 1) | (F.max("page") != count("*")), "page_not_requested")
        .when(~bool_and(is_valid_response()), "page_not_delivered")
        .when(~max_by(is_partial_page, "page"), "end_not_reached")
    )
    return pages.groupBy(*EXTRACTION_KEY).agg(
        F.max("page").alias("last_page"), reason.alias("reason")
    )


def _filter_by_extractions(
    df: DataFrame, extractions: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose extraction key is in `extractions`, or exclude them with an anti join."""
    return skew_lookup_join(
        df, extractions.select(*EXTRACTION_KEY).distinct(), list(EXTRACTION_KEY), how
    )


def _append_stories(lake: Lake, answers: DataFrame) -> int:
    bronze = lake.bronze_stories
    if bronze.batches():
        answers = _filter_by_extractions(answers, bronze.read(), "left_anti")
    return bronze.append(story_records(answers))


def _replace_sources(lake: Lake, answers: DataFrame) -> int:
    sources = unnest_records(
        answers, SOURCE_WITH_EXTRA_KEYS, *EXTRACTION_KEY, "response_id"
    )
    # Sources loaded without an edition default to their own locale and language.
    stored = union_all([sources.limit(0), read_catalogue(lake)]).withColumns(
        {name: coalesce(name, name.removeprefix("query_")) for name in EDITION_KEY}
    )
    candidates = union_all([sources, stored.withColumn("is_stored", lit(True))])
    latest = keep_last(
        candidates.select(*EXTRACTION_KEY, "is_stored"),
        EDITION_KEY,
        ["extracted_at", "is_stored"],
    )
    newer_extractions = materialize(latest.filter(isnull("is_stored")))
    if newer_extractions.isEmpty():
        return store_catalogue(lake, sources.limit(0))
    unchanged = stored.join(newer_extractions, list(EDITION_KEY), "left_anti")
    merged = union_all([unchanged, _filter_by_extractions(sources, newer_extractions)])
    return store_catalogue(lake, merged.select(*stored.columns))
