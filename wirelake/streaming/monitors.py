"""Streaming monitors for feed volume, bursts and outages.

Each writes to a date-partitioned table. A micro-batch rewrites only the partitions it can affect.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from wirelake.functions.stories import is_short_title, is_description_missing
from wirelake.functions.times import MINUTE, hour_start, period_number, utc_date
from wirelake.lake import Lake, VersionedTable
from wirelake.operators.frames import distinct_days
from wirelake.operators.sequences import merge_intervals, with_running_total
from wirelake.schemas import (
    BIGINT,
    DATE,
    DELIVERY_KEY,
    EDITION_KEY,
    TEXT,
    TIME,
    columns,
)
from wirelake.sources.responses import classify_responses
from wirelake.streaming.job import ArrivalLog, StreamJob

HOURLY_VOLUME = columns(
    hour_start=TIME,
    query_locale=TEXT,
    query_language=TEXT,
    deliveries=BIGINT,
    short_titles=BIGINT,
    no_descriptions=BIGINT,
    extracted_date=DATE,
)
BURST = columns(
    source=TEXT, started_at=TIME, ended_at=TIME, deliveries=BIGINT, ended_date=DATE
)
OUTAGE = columns(
    query_locale=TEXT,
    query_language=TEXT,
    first_response_id=BIGINT,
    started_at=TIME,
    last_failure_at=TIME,
    failures=BIGINT,
    recovered_at=TIME,
    started_date=DATE,
)


class HourlyVolumeMonitor(StreamJob):
    """Counts deliveries, short titles and missing descriptions per edition and hour."""

    def __init__(self, lake: Lake, name: str = "hourly_volume") -> None:
        super().__init__(lake, name)
        self.table = VersionedTable(lake, f"gold/{name}", ["extracted_date"])
        self._log = ArrivalLog(lake, f"{name}/deliveries", DELIVERY_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.table.declare(HOURLY_VOLUME)
        return stream_df.select(
            *DELIVERY_KEY,
            "extracted_at",
            *EDITION_KEY,
            is_short_title(),
            is_description_missing(),
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        new_df = self._log.admit(batch_df, batch)
        metric_columns = {
            "deliveries": lit(1),
            "short_titles": col("is_short_title").cast("int"),
            "no_descriptions": col("lacks_description").cast("int"),
        }
        increments_df = new_df.withColumns(
            {"hour_start": hour_start("extracted_at"), **metric_columns}
        )
        totals_df = (
            self.table.read(before=batch, days=distinct_days(new_df, "extracted_date"))
            .unionByName(increments_df.select(*HOURLY_VOLUME.names))
            .groupBy("hour_start", *EDITION_KEY, "extracted_date")
            .agg(*[F.sum(name).alias(name) for name in metric_columns])
        )
        self.table.publish(totals_df, batch, probe=new_df)


class SourceBurstMonitor(StreamJob):
    """Sessionizes each source's deliveries into bursts, split at gaps longer than `gap_minutes`.

    New deliveries are aggregated into one interval per source and time bucket, then merged with
    existing bursts within the gap. A late delivery can therefore merge two bursts.
    """

    def __init__(
        self, lake: Lake, gap_minutes: int = 30, name: str = "source_bursts"
    ) -> None:
        super().__init__(lake, name)
        self.table = VersionedTable(lake, f"gold/{name}", ["ended_date"])
        self._log = ArrivalLog(lake, f"{name}/deliveries", DELIVERY_KEY)
        self._gap = gap_minutes * MINUTE

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.table.declare(BURST)
        return stream_df.filter(isnotnull("source")).select(
            *DELIVERY_KEY, "extracted_at", "source"
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        new_df = self._log.admit(batch_df, batch)
        # The bucket width equals the gap, so all deliveries in a bucket belong to the same burst.
        buckets_df = new_df.groupBy(
            "source", period_number("extracted_at", self._gap)
        ).agg(
            F.min("extracted_at").alias("started_at"),
            F.max("extracted_at").alias("ended_at"),
            count("*").alias("deliveries"),
        )
        lookback_start = timestamp_seconds(
            unix_seconds(F.min("extracted_at")) - self._gap
        )
        (first_day,) = new_df.select(utc_date(lookback_start)).first()
        if first_day is None:
            return
        affected_days = self.table.days_from(first_day)
        existing_df = self.table.read(before=batch, days=affected_days)
        intervals_df = existing_df.unionByName(buckets_df, allowMissingColumns=True)
        bursts_df = merge_intervals(intervals_df, "source", self._gap, "deliveries")
        dated_df = bursts_df.withColumn("ended_date", utc_date("ended_at"))
        self.table.publish(dated_df, batch, days=affected_days, probe=new_df)


class FeedOutageMonitor(StreamJob):
    """Tracks outages (consecutive failed responses) per edition, including ongoing ones.

    A late response can start, extend, split or end an outage. Each batch therefore recomputes the
    outages that had not ended before its earliest response for that edition.
    """

    def __init__(self, lake: Lake, name: str = "feed_outages") -> None:
        super().__init__(lake, name)
        self.table = VersionedTable(lake, f"gold/{name}", ["started_date"])
        self._log = ArrivalLog(lake, f"{name}/responses", ["response_id"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.table.declare(OUTAGE)
        is_valid = isnotnull("records").alias("is_good")
        return classify_responses(stream_df).select(
            *EDITION_KEY, "extracted_at", "response_id", is_valid
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        new_df = self._log.admit(batch_df, batch)
        earliest_df = new_df.groupBy(*EDITION_KEY).agg(
            F.min("extracted_at").alias("earliest")
        )
        recovered_later = col("recovered_at") >= col("earliest")
        is_affected = isnotnull("earliest") & (isnull("recovered_at") | recovered_later)

        def with_earliest_timestamp(df: DataFrame) -> DataFrame:
            return df.join(earliest_df, list(EDITION_KEY), "left")

        existing_df = with_earliest_timestamp(self.table.read(before=batch))
        start_dates_df = existing_df.filter(is_affected).select("started_date")
        affected_days = distinct_days(
            start_dates_df.union(new_df.select("extracted_date")), "started_date"
        )
        if not affected_days:
            return
        responses_df = self._log.table.read(
            days=self._log.table.days_from(affected_days[0])
        )
        recomputed_df = with_earliest_timestamp(find_outages(responses_df)).filter(
            is_affected
        )
        unchanged_df = existing_df.filter(
            ~is_affected & (col("started_date") >= affected_days[0])
        )
        outages_df = unchanged_df.unionByName(recomputed_df).select(*OUTAGE.names)
        self.table.publish(outages_df, batch, days=affected_days, probe=new_df)


def find_outages(responses_df: DataFrame) -> DataFrame:
    """Return one row per edition and maximal run of consecutive responses with `is_good` false.

    Uses gaps-and-islands grouping: responses with the same number of preceding successes form one
    run of failures followed by at most one success, which marks the recovery.
    """
    is_valid = col("is_good")
    extracted_at = col("extracted_at")
    numbered_df = with_running_total(
        responses_df,
        "good_before",
        is_valid.cast("int"),
        keys=EDITION_KEY,
        order=["extracted_at", "response_id"],
        chunk=period_number(extracted_at, MINUTE),
    )
    first_failure = F.min(when(~is_valid, struct(extracted_at, "response_id")))
    return (
        numbered_df.groupBy(*EDITION_KEY, "good_before")
        .agg(
            first_failure["response_id"].alias("first_response_id"),
            first_failure["extracted_at"].alias("started_at"),
            F.max(when(~is_valid, extracted_at)).alias("last_failure_at"),
            count_if(~is_valid).alias("failures"),
            F.max(when(is_valid, extracted_at)).alias("recovered_at"),
        )
        .filter(col("failures") > 0)
        .withColumn("started_date", utc_date("started_at"))
        .drop("good_before")
    )
