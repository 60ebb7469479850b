"""Gold layer: story counts per source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from wirelake.functions.stories import source_domain
from wirelake.lake import AppendTable, Lake, VersionedTable
from wirelake.lake.scratch import materialize
from wirelake.operators.counts import (
    count_by_domain,
    count_by_source,
    domain_counts_to_sources,
)
from wirelake.operators.dedup import deduplicate_stories
from wirelake.operators.enrich import UNKNOWN_SOURCE
from wirelake.operators.frames import in_days
from wirelake.operators.joins import prefilter_by_keys
from wirelake.schemas import SOURCE_COUNT


def rebuild_gold(lake: Lake, unknown_source: str = UNKNOWN_SOURCE) -> int:
    """Rebuild gold, reading only two silver columns. If silver is empty, gold is left unchanged."""
    silver = lake.silver.read()
    return lake.gold.overwrite(count_by_source(silver, unknown_source), probe=silver)


def refresh_gold(lake: Lake, unknown_source: str = UNKNOWN_SOURCE) -> int:
    """Like `rebuild_gold`, but incremental: sum stored daily counts and recount only stale days."""
    daily_table = lake.gold_by_day
    versions = lake.silver.day_versions()
    counted_days = [
        versions[name] for name in daily_table.built_from() if name in versions
    ]
    is_counted = in_days("published_date", counted_days)
    changed = lake.silver.read().filter(~is_counted)
    counts = changed.groupBy("published_date", "source_name").agg(
        count("uuid").alias("stories")
    )
    if counted_days:
        counts = counts.unionByName(daily_table.read().filter(is_counted))
    if not daily_table.overwrite(counts, built_from=versions):
        return rebuild_gold(lake, unknown_source)
    name = coalesce("source_name", lit(unknown_source)).alias("source_name")
    totals = daily_table.read().groupBy(name).agg(F.sum("stories").alias("story_count"))
    return lake.gold.overwrite(totals, probe=daily_table.read())


def read_gold(lake: Lake) -> DataFrame:
    """Return the stored counts, ordered by source name."""
    return lake.gold.read().orderBy("source_name")


class RunningCounts:
    """Gold counts maintained incrementally by adding new stories, without ever recomputing.

    `counted` tracks the uuids already counted, and `counts` has one version per `counted` batch.
    A story is attributed to a source using the catalogue at the time it is added.
    """

    def __init__(self, lake: Lake) -> None:
        self.counted = AppendTable(lake, "gold/counted_stories")
        self.counts = VersionedTable(lake, "gold/running_count_by_source")

    def add(
        self, deliveries: DataFrame, catalogue: DataFrame, batch: str | None = None
    ) -> None:
        """Count the stories whose uuid is new. Adding the same deliveries again is a no-op."""
        stories = deduplicate_stories(deliveries, source_domain()).select(
            "uuid", "source_domain"
        )
        if self.counted.batches():
            stories = materialize(stories)
            existing = prefilter_by_keys(
                self.counted.read().select("uuid"), stories, "uuid"
            )
            self.counted.append(
                stories.join(existing, "uuid", "left_anti"), batch, probe=stories
            )
        else:
            self.counted.append(stories, batch, probe=deliveries)
        self._catch_up(catalogue)

    def _catch_up(self, catalogue: DataFrame) -> None:
        """Merge every batch that has no version yet, including any left by an interrupted run."""
        self.counts.declare(SOURCE_COUNT)
        merged_batches = set(self.counts.batches())
        for batch in self.counted.batches():
            if batch in merged_batches:
                continue
            stories = self.counted.read_batch(batch)
            batch_counts = domain_counts_to_sources(count_by_domain(stories), catalogue)
            totals = (
                self.counts.read()
                .unionByName(batch_counts)
                .groupBy("source_name")
                .agg(F.sum("story_count").alias("story_count"))
            )
            self.counts.publish(totals, batch, probe=stories)
