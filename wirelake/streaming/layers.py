"""Streaming jobs that incrementally update the bronze, silver and gold layers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    nvl2,
    struct,
    when,
)

from wirelake.functions.stories import extracted_date, source_domain
from wirelake.lake import AppendTable, Lake, VersionedTable
from wirelake.lake.layout import PUBLICATION_PARTITION_COLUMNS
from wirelake.lake.scratch import materialized_briefly
from wirelake.operators.counts import domain_counts_to_sources
from wirelake.operators.dedup import keep_first, find_changed_first_deliveries
from wirelake.operators.enrich import (
    clean_stories,
    count_listings_by_domain,
    with_publication_day,
)
from wirelake.operators.frames import distinct_days, empty_frame, union_all
from wirelake.operators.joins import skew_lookup_join
from wirelake.plans.bronze import append_stories
from wirelake.schemas import ARRIVAL_ORDER, BIGINT, SOURCE_COUNT, TEXT, columns
from wirelake.settings import UNFILTERED_FEED, FeedSettings
from wirelake.sources.feed import story_records
from wirelake.streaming.job import StreamJob, with_totals

_DELIVERY = (*ARRIVAL_ORDER, "source_domain")


class BronzeIngest(StreamJob):
    """Appends records from landed responses to bronze and quarantines invalid responses."""

    def __init__(
        self,
        lake: Lake,
        settings: FeedSettings = UNFILTERED_FEED,
        name: str = "bronze_ingest",
    ) -> None:
        super().__init__(lake, name)
        self._settings = settings

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.lake.bronze_stories.declare(
            story_records(stream_df, self._settings).schema
        )
        return stream_df

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        append_stories(self.lake, batch_df, batch, self._settings)


class NewStoriesJob(StreamJob):
    """Deduplicates and cleans incoming stories, adds their source and appends them to `table`.

    The state store holds one entry per uuid. By default entries never expire, so a story is never
    emitted twice. A watermark delay (`horizon`) such as `"7 days"` bounds the state, with a
    trade-off: a story redelivered after that delay is emitted again, and deliveries older than the
    watermark are dropped.
    """

    def __init__(
        self,
        lake: Lake,
        catalogue_df: DataFrame,
        horizon: str | None = None,
        name: str = "new_stories",
    ) -> None:
        super().__init__(lake, name)
        self.table = AppendTable(lake, f"silver/{name}", PUBLICATION_PARTITION_COLUMNS)
        self._horizon = horizon
        self._listed = count_listings_by_domain(catalogue_df).select(
            "source_domain", col("source_domain").alias("source_name")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        self.table.declare(
            self._enrich(empty_frame(self.lake.spark, stream_df.schema)).schema
        )
        stories_df = stream_df.filter(isnotnull("uuid"))
        if self._horizon is None:
            return with_totals(stories_df, "uuid")
        watermarked_df = stories_df.select("uuid", "extracted_at").withWatermark(
            "extracted_at", self._horizon
        )
        deduped_df = watermarked_df.dropDuplicatesWithinWatermark(["uuid"])
        return union_all(
            [stories_df, deduped_df.select("uuid", lit(0).alias("_total"))]
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        # Materialize the whole batch once; Spark only commits state when it is fully evaluated.
        with materialized_briefly(self.lake.spark, batch_df) as batch_df:
            is_delivery = isnull("_total")
            is_new = (F.max("_total") <= count_if(is_delivery)).alias("is_new")
            new_uuids_df = batch_df.groupBy("uuid").agg(is_new).filter("is_new")
            first_deliveries_df = keep_first(
                batch_df.filter(is_delivery).drop("_total")
            )
            new_stories_df = first_deliveries_df.join(new_uuids_df, "uuid", "left_semi")
            self.table.append(self._enrich(new_stories_df), batch, probe=new_uuids_df)

    def _enrich(self, stories_df: DataFrame) -> DataFrame:
        return skew_lookup_join(
            clean_stories(with_publication_day(stories_df)),
            self._listed,
            "source_domain",
        )


class GoldCountsJob(StreamJob):
    """Incrementally maintains the gold counts in `table` for all stories delivered so far.

    A late delivery can predate the one already counted and have a different domain. Each batch
    therefore logs the stories whose first delivery changed, increments the new domain's count and
    decrements the old one's. The per-domain totals are then joined to the catalogue.

    The state store holds each story's first delivery, so new and duplicate stories need no history
    lookup. The change log is read only when a late delivery supersedes a story's first delivery,
    and only for that story's date partitions.
    """

    def __init__(
        self, lake: Lake, catalogue_df: DataFrame, name: str = "live_source_counts"
    ) -> None:
        super().__init__(lake, name)
        self.table = VersionedTable(lake, f"gold/{name}")
        self._firsts = AppendTable(
            lake, f"state/{name}/first_deliveries", ["extracted_date"]
        )
        self._by_domain = VersionedTable(lake, f"state/{name}/count_by_domain")
        self._catalogue = catalogue_df

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deliveries_df = stream_df.select(
            "uuid", *ARRIVAL_ORDER, source_domain(), extracted_date()
        )
        self._firsts.declare(deliveries_df.schema)
        self._by_domain.declare(
            columns(source_domain=TEXT, kept_rows=BIGINT, story_count=BIGINT)
        )
        self.table.declare(SOURCE_COUNT)
        first_delivery = F.min(struct(*_DELIVERY)).alias("first")
        return with_totals(
            deliveries_df,
            "uuid",
            first_delivery,
            collect_set("extracted_date").alias("days"),
        )

    def apply(self, batch_df: DataFrame, batch: str) -> None:
        by_story_df = batch_df.groupBy("uuid").agg(
            F.min(when(isnull("_total"), struct(*_DELIVERY))).alias("earliest_here"),
            F.min("first").alias("first"),
            when(F.max("_total") > count_if(isnull("_total")), F.max("days")).alias(
                "days"
            ),
        )
        first_deliveries_df = by_story_df.filter("earliest_here = first").select(
            "uuid", "first.*", "days"
        )
        with materialized_briefly(self.lake.spark, first_deliveries_df) as new_df:
            existing_df = self._firsts.read(
                before=batch, days=self._earlier_days(new_df)
            )
            changes_df = find_changed_first_deliveries(
                existing_df, new_df, _DELIVERY
            ).select("uuid", "new.*", "old")
            if not self._firsts.append(
                changes_df.select("*", extracted_date()), batch, probe=new_df
            ):
                return
        changelog_df = self._firsts.read_batch(batch)

        def build_count_deltas(df: DataFrame, domain_col: str, delta: int) -> DataFrame:
            return df.select(
                col(domain_col).alias("source_domain"),
                lit(delta).alias("kept_rows"),
                nvl2("uuid", lit(delta), lit(0)).alias("story_count"),
            )

        increments_df = build_count_deltas(changelog_df, "source_domain", 1)
        decrements_df = build_count_deltas(
            changelog_df.filter(isnotnull("old")), "old.source_domain", -1
        )
        domain_counts_df = (
            union_all(
                [self._by_domain.read(before=batch), increments_df, decrements_df]
            )
            .groupBy("source_domain")
            .agg(
                F.sum("kept_rows").alias("kept_rows"),
                F.sum("story_count").alias("story_count"),
            )
            .filter(col("kept_rows") > 0)
        )
        self._by_domain.publish(domain_counts_df, batch, probe=changelog_df)
        source_counts_df = domain_counts_to_sources(
            self._by_domain.read(), self._catalogue
        )
        self.table.publish(source_counts_df, batch, probe=changelog_df)

    def _earlier_days(self, stories_df: DataFrame) -> list[date | None]:
        if not self._firsts.batches():
            return []
        return distinct_days(stories_df.select(explode("days").alias("day")), "day")
