"""The live feed as a frame of responses, fetched by the executors."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_max,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    size,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema

from wirelake.schemas import EDITION_KEY, INT, TEXT, columns
from wirelake.sources.service import FeedService

_MAX_PAGE_NUMBER = 2**31 - 1
_RESPONSES_PER_BATCH = 64
_FETCHED_SCHEMA = columns(
    edition_no=INT,
    query_locale=TEXT,
    query_language=TEXT,
    query_limit=INT,
    page=INT,
    http_status=INT,
    body=TEXT,
    records_sent=INT,
)


@dataclass(frozen=True)
class Paging:
    """How many records to ask for at once, and how many requests may be under way.

    An edition's pages are dealt out to `lanes` that are fetched side by side. All lanes together
    run in `max_requests` tasks, which is therefore the most that the service sees at a time.
    """

    page_size: int = 100
    lanes: int = 2
    max_requests: int = 8


DEFAULT_PAGING = Paging()


def find_missing_pages(
    editions: DataFrame, landed: DataFrame, paging: Paging
) -> DataFrame:
    """The editions that the `landed` responses do not cover, with the pages that they lack.

    An edition needs its pages up to the first empty one, or up to its `record_limit` if that is not
    null. It lacks its `holes`, and the pages from `next_page` to `last_page`.
    """
    delivered = (
        landed.where(isnotnull("records_sent"))
        .groupBy(*EDITION_KEY)
        .agg(
            collect_set("page").alias("pages"),
            F.min(when(col("records_sent") == 0, col("page"))).alias("empty_page"),
        )
    )
    limit_page = ceil(col("record_limit") / paging.page_size)
    last_page = least(limit_page, "empty_page", lit(_MAX_PAGE_NUMBER)).cast("int")
    reached = least(zeroifnull(array_max("pages")), last_page)
    holes = when(reached > 0, array_except(sequence(lit(1), reached), "pages"))
    return (
        editions.join(delivered, list(EDITION_KEY), "left")
        .select(
            *EDITION_KEY,
            least("record_limit", lit(paging.page_size)).alias("query_limit"),
            coalesce(holes, array()).alias("holes"),
            (reached + 1).alias("next_page"),
            last_page.alias("last_page"),
        )
        .where((size("holes") > 0) | (col("next_page") <= col("last_page")))
    )


def fetch_responses(
    missing: DataFrame,
    service: FeedService,
    endpoint: str,
    paging: Paging,
    first_id: int = 1,
) -> DataFrame:
    """An endpoint's answers for the `missing_pages`.

    A failed request is a row too. `response_id` counts from `first_id` in order of page, with gaps.
    Every action on the frame asks the service again, so write it once and work from the copy.
    """
    edition_count = missing.count()
    answer_schema = to_arrow_schema(_FETCHED_SCHEMA)
    lane_count = paging.lanes

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lane in (lane for batch in batches for lane in batch.to_pylist()):
            query = {
                name: lane[f"query_{name}"] for name in ("locale", "language", "limit")
            }
            own = slice(lane["lane_no"], None, lane_count)
            further = range(lane["next_page"], lane["last_page"] + 1)
            pages = service.pages(
                endpoint, query, chain(lane["holes"][own], further[own])
            )
            for some in batched(pages, _RESPONSES_PER_BATCH):
                rows = [lane | page._asdict() for page in some]
                yield pa.RecordBatch.from_pylist(rows, answer_schema)

    # Editions are configuration, a handful of rows, so one task can number them.
    edition_no = row_number().over(Window.orderBy(*EDITION_KEY)) - 1
    lanes = missing.withColumn("edition_no", edition_no).withColumn(
        "lane_no", explode(sequence(lit(0), lit(paging.lanes - 1)))
    )
    fetched = lanes.repartition(paging.max_requests).mapInArrow(fetch, _FETCHED_SCHEMA)
    number = (col("page").cast("long") - 1) * edition_count + col("edition_no")
    return fetched.withColumn("response_id", first_id + number).drop("edition_no")
