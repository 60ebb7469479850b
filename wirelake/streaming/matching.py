"""Streaming join that matches deliveries of the same article across two feeds."""

import math
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    isnotnull,
    unix_micros,
    when,
)

from wirelake.functions.stories import extracted_date
from wirelake.lake import AppendTable, Lake
from wirelake.operators.frames import distinct_days, union_all
from wirelake.operators.joins import many_to_many_join
from wirelake.schemas import BIGINT, DELIVERY_KEY, INT, TEXT, TIME, columns
from wirelake.session import run_concurrently
from wirelake.streaming.job import ArrivalLog, StreamJob

FEED_PAIR = columns(
    delivery_id=BIGINT,
    response_id=BIGINT,
    position=INT,
    url=TEXT,
    partner_at=TIME,
    main_at=TIME,
    first_feed=TEXT,
)


def union_feed_streams(main_df: DataFrame, partner_df: DataFrame) -> DataFrame:
    """Union both streams as input for `FeedMatchJob`. Only partner rows have a `delivery_id`."""
    return union_all(
        [
            main_df.select(*DELIVERY_KEY, "url", "extracted_at"),
            partner_df.select("delivery_id", "url", "extracted_at"),
        ]
    )


class FeedMatchJob(StreamJob):
    """Appends to `table` each pair of deliveries with the same URL, at most `window` apart.

    A pair is emitted by the batch containing its second delivery, however late that arrives. The
    join keys are URL and date, so only nearby date partitions are read and compared. The join for
    a hot URL is spread across multiple tasks to handle skew.
    """

    def __init__(
        self,
        lake: Lake,
        window: timedelta = timedelta(hours=24),
        name: str = "feed_pairs",
    ) -> None:
        super().__init__(lake, name)
        self.table = AppendTable(lake, f"silver/{name}")
        self._main = ArrivalLog(lake, f"{name}/main", DELIVERY_KEY)
        self._partner = ArrivalLog(lake, f"{name}/partner", ["delivery_id"])
        self._window = window
        window_days = math.ceil(window / timedelta(days=1))
        self._day_offsets = list(range(-window_days, window_days + 1))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.table.declare(FEED_PAIR)
        return stream_df.filter(col("url") != "")

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        is_partner = isnotnull("delivery_id")
        new_main_df, new_partner_df, batch_days = run_concurrently(
            self.lake.spark,
            partial(
                self._main.admit,
                batch_df.filter(~is_partner).drop("delivery_id"),
                batch,
            ),
            partial(
                self._partner.admit,
                batch_df.filter(is_partner).drop(*DELIVERY_KEY),
                batch,
            ),
            partial(distinct_days, batch_df, extracted_date()),
        )
        candidate_days = {
            day + timedelta(offset)
            for day in batch_days
            for offset in self._day_offsets
        }
        all_main_df = self._main.table.read(days=candidate_days)
        existing_partner_df = self._partner.table.read(
            before=batch, days=candidate_days
        )
        pairs_df = self._pairs(all_main_df, new_partner_df).union(
            self._pairs(new_main_df, existing_partner_df)
        )
        self.table.append(pairs_df, batch, probe=batch_df)

    def _pairs(self, main_df: DataFrame, partner_df: DataFrame) -> DataFrame:
        candidate_days = array(
            *[date_add("extracted_date", offset) for offset in self._day_offsets]
        )
        candidates_df = many_to_many_join(
            main_df.withColumnRenamed("extracted_at", "main_at"),
            partner_df.withColumnRenamed("extracted_at", "partner_at").withColumn(
                "extracted_date", explode(candidate_days)
            ),
            ["url", "extracted_date"],
        )
        main_lag_micros = unix_micros("main_at") - unix_micros("partner_at")
        return (
            candidates_df.filter(
                F.abs(main_lag_micros) <= self._window // timedelta(microseconds=1)
            )
            .withColumn(
                "first_feed", when(main_lag_micros > 0, "partner").otherwise("main")
            )
            .select(*FEED_PAIR.names)
        )
