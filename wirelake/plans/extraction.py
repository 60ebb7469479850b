"""Landing layer: fetch from the live feed once and store the raw responses unmodified."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, zeroifnull

from wirelake.errors import IncompleteExtractionError
from wirelake.lake import AppendTable, Lake
from wirelake.schemas import (
    EDITION_KEY,
    INT,
    SOURCES_ENDPOINT,
    STORIES_ENDPOINT,
    STORY_RESPONSE,
    columns,
)
from wirelake.settings import DEFAULT_STORY_LIMIT
from wirelake.sources.live import (
    DEFAULT_PAGING,
    Paging,
    fetch_responses,
    find_missing_pages,
)
from wirelake.sources.service import FeedService

_LANDED_SCHEMA = columns(STORY_RESPONSE, records_sent=INT)


def extract_feed(
    lake: Lake,
    editions: DataFrame,
    service: FeedService,
    batch: str | None = None,
    paging: Paging = DEFAULT_PAGING,
    *,
    limited: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """Land each edition's top stories and full catalogue; return the responses for both.

    Stories are fetched up to the edition's `story_limit`, or in full if `limited` is false. If a
    page is missing, all responses are still landed, but `IncompleteExtractionError` is raised so
    that partial data is never loaded as complete. Rerunning the same `batch` fetches only the
    missing pages. A retried task repeats its requests, but only one attempt's responses are kept.
    """
    batch = batch or uuid4().hex
    now, incomplete = datetime.now(UTC), []

    def land_endpoint(
        table: AppendTable, endpoint: str, requested: DataFrame
    ) -> DataFrame:
        table.declare(_LANDED_SCHEMA)
        existing = _read_landed_responses(table, batch)
        attempts = len(_list_attempt_batches(table, batch))
        missing = find_missing_pages(requested, existing, paging)
        (last_id,) = table.read().select(F.max("response_id")).first()
        started_at = coalesce(existing.select(F.min("extracted_at")).scalar(), lit(now))
        responses = fetch_responses(
            missing, service, endpoint, paging, (last_id or 0) + 1
        )
        batch_name = f"{batch}.retry{attempts}" if attempts else batch
        table.append(
            responses.withColumn("extracted_at", started_at), batch_name, probe=missing
        )

        landed = _read_landed_responses(table, batch)
        still_missing = (
            find_missing_pages(requested, landed, paging).select(*EDITION_KEY).collect()
        )
        incomplete.extend(
            f"{endpoint} of {locale}-{language}" for locale, language in still_missing
        )
        return landed

    uncapped = editions.withColumn("record_limit", lit(None).cast("int"))
    capped = editions.withColumn(
        "record_limit", coalesce("story_limit", lit(DEFAULT_STORY_LIMIT))
    )
    stories = land_endpoint(
        lake.landed_stories, STORIES_ENDPOINT, capped if limited else uncapped
    )
    sources = land_endpoint(lake.landed_sources, SOURCES_ENDPOINT, uncapped)
    if incomplete:
        raise IncompleteExtractionError(
            f"batch {batch} lacks pages for {', '.join(sorted(incomplete))}"
        )
    return _with_remaining_limit(stories, capped) if limited else stories, sources


def _list_attempt_batches(table: AppendTable, batch: str) -> list[str]:
    return [
        name
        for name in table.batches()
        if batch in (name, name.rpartition(".retry")[0])
    ]


def _read_landed_responses(table: AppendTable, batch: str) -> DataFrame:
    return table.read_batches(_list_attempt_batches(table, batch)).to(_LANDED_SCHEMA)


def _with_remaining_limit(responses: DataFrame, editions: DataFrame) -> DataFrame:
    """Add `records_wanted`, the edition's `record_limit` minus the records on preceding pages."""
    # The limit caps the number of pages per edition, which bounds the window partition size.
    window = Window.partitionBy(*EDITION_KEY).orderBy("page")
    prior_count = F.sum("records_sent").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    remaining = (col("record_limit") - zeroifnull(prior_count)).alias("records_wanted")
    limits = responses.join(editions, list(EDITION_KEY)).select(
        "response_id", remaining
    )
    return responses.join(limits, "response_id")
