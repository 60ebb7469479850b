"""The data lake's directory layout and standard tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wirelake.lake.audit import AuditLog
from wirelake.lake.batches import AppendTable, VersionedTable
from wirelake.lake.files import HadoopFileSystem
from wirelake.lake.scratch import scratch_path
from wirelake.lake.tables import Table

# Names of the four main tables, in write order.
BRONZE_STORIES = "top_stories"
BRONZE_SOURCES = "sources"
SILVER = "top_stories_enriched"
GOLD = "news_count_by_source"

PUBLICATION_PARTITION_COLUMNS = ("published_date",)
CATEGORY_LIST = "category_list"

# Used for tables where every refresh rewrites the affected date partitions.
_HIGH_COMPRESSION_CODEC = "zstd"


class Lake:
    """A per-run handle to a data lake. All persistent state is stored under the root directory.

    Tables are located at `<layer>/[<feed>/]<entity>`. Open additional tables by path, e.g.
    `Table(lake, "gold/my_report")`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        *,
        feed: str = "feed",
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.feed = feed
        self.file_format = file_format
        self.files = HadoopFileSystem(spark, self.root)
        self.audit = AuditLog(spark, self.files, f"{self.root}/logs")

        self.landed_stories = AppendTable(self, f"landing/{feed}/story_responses")
        self.landed_sources = AppendTable(self, f"landing/{feed}/source_responses")
        self.landed_attempts = AppendTable(self, f"landing/{feed}/page_attempts")
        self.rejected_stories = AppendTable(
            self, f"quarantine/{feed}/rejected_story_responses"
        )
        self.rejected_sources = AppendTable(
            self, f"quarantine/{feed}/rejected_source_responses"
        )
        self.cut_extractions = AppendTable(
            self, f"quarantine/{feed}/incomplete_extractions"
        )
        self.bronze_stories = AppendTable(
            self, f"bronze/{feed}/{BRONZE_STORIES}", PUBLICATION_PARTITION_COLUMNS
        )
        self.bronze_sources = Table(
            self, f"bronze/{feed}/{BRONZE_SOURCES}", [CATEGORY_LIST]
        )
        self.silver = Table(
            self,
            f"silver/{SILVER}",
            PUBLICATION_PARTITION_COLUMNS,
            _HIGH_COMPRESSION_CODEC,
        )
        self.silver_listings = AppendTable(self, f"state/{SILVER}/listings")
        self.silver_firsts = VersionedTable(
            self,
            f"state/{SILVER}/firsts",
            PUBLICATION_PARTITION_COLUMNS,
            _HIGH_COMPRESSION_CODEC,
        )
        self.gold = Table(self, f"gold/{GOLD}")
        self.gold_by_day = Table(self, f"state/{GOLD}/count_by_day")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in the shared checkpoint directory, deleted on application exit."""
        return cls(spark, scratch_path(spark, "lake"))

    def next_run(self) -> Lake:
        """Return a handle to the same lake with a new run ID."""
        return Lake(self.spark, self.root, feed=self.feed, file_format=self.file_format)
