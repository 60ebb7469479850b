"""A narrow index of each story's first delivery, so silver can avoid full scans of bronze.

The index is partitioned by publication day. Each version is named after the bronze batches it
covers and contains only the partitions they changed, so an interrupted run can always resume.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, first, isnotnull, isnull, lit

from wirelake.lake import Lake
from wirelake.lake.batches import BATCH_COLUMN, Days
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import (
    keep_first,
    find_changed_first_deliveries,
    top_n_per_key,
)
from wirelake.operators.enrich import MatchBy, clean_stories
from wirelake.operators.frames import distinct_days, union_all
from wirelake.operators.joins import split_by_keys
from wirelake.plans.in_place import repartition_by_day, read_filtered_rows
from wirelake.schemas import ARRIVAL_ORDER, TEXT

# Break ties in arrival order by keeping the delivery that was stored first.
STORED_ORDER = (*ARRIVAL_ORDER, BATCH_COLUMN)

_ORDER = (*ARRIVAL_ORDER, "bronze_batch")
_MATCH_KEYS = tuple(match_by.value[0] for match_by in MatchBy)
_FIELDS = (*_ORDER, "published_date", *_MATCH_KEYS)


class FirstDeliveries:
    """The first-delivery index at a given `version`, covering the oldest bronze `batches`."""

    def __init__(self, lake: Lake, batches: Sequence[str], version: str) -> None:
        self._bronze = lake.bronze_stories
        self._table = lake.silver_firsts
        self._batches, self._version = batches, version

    def read(self, days: Days | None = None) -> DataFrame:
        """Return each uuid's arrival order columns, publication day and source join keys."""
        versions = self._table.batches()
        later_versions = versions[versions.index(self._version) + 1 :]
        return self._table.read(
            before=later_versions[0] if later_versions else None, days=days
        )

    def days_changed_since(self) -> set[date | None]:
        """Return the days on which later versions add or remove a story."""
        return self._table.days_written_after(self._version)

    def stories(self, days: Days) -> DataFrame:
        """Return the full bronze rows of the first deliveries on `days`, pruning other days."""

        def filter_first_deliveries(deliveries: DataFrame) -> DataFrame:
            # A uuid-only marker row sorts first, so the next row is the story's first delivery.
            with_markers = union_all([deliveries, self.read(days).select("uuid")])
            story_window = Window.partitionBy("uuid").orderBy(*STORED_ORDER)
            return (
                top_n_per_key(with_markers, ["uuid"], STORED_ORDER, 2, "_rank")
                .withColumn("_marked", isnull(first(BATCH_COLUMN).over(story_window)))
                .filter(col("_marked") & (col("_rank") == 2))
                .drop("_rank", "_marked")
            )

        return read_filtered_rows(
            self._bronze, filter_first_deliveries, self._batches, days
        ).drop(BATCH_COLUMN)


def track_first_deliveries(lake: Lake, batches: Sequence[str]) -> FirstDeliveries:
    """Update the index to cover the oldest bronze `batches`, reading only unprocessed ones.

    All batches are read on the first run and after a bronze reload.
    """
    table = lake.silver_firsts
    versions = list(accumulate(batches, _next_version))
    stored = table.batches()
    num_indexed = max(
        (count for count, name in enumerate(versions, 1) if name in stored), default=0
    )
    if not num_indexed:
        bronze = lake.bronze_stories
        stale_days = table.days_written_after(None)
        index_df = _select_index_columns(
            read_filtered_rows(bronze, partial(keep_first, order=STORED_ORDER), batches)
        )
        deliveries = bronze.read_batches(batches)
        table.publish(
            index_df, versions[-1], days=stale_days, probe=deliveries, arranged=True
        )
        return FirstDeliveries(lake, batches, versions[-1])
    # No-op batches create no version. If a later version exists, the pending batches were no-ops.
    version = versions[num_indexed - 1]
    pending = batches[num_indexed:]
    if pending and version == stored[-1] and _merge(lake, pending, versions[-1]):
        version = versions[-1]
    return FirstDeliveries(lake, batches, version)


def _next_version(version: str, batch: str) -> str:
    return sha256(f"{version}/{batch}".encode()).hexdigest()[:32]


def _select_index_columns(deliveries: DataFrame) -> DataFrame:
    stories = clean_stories(deliveries)
    missing = {
        key: lit(None).cast(TEXT) for key in _MATCH_KEYS if key not in stories.columns
    }
    return stories.withColumns({"bronze_batch": col(BATCH_COLUMN), **missing}).select(
        "uuid", *_FIELDS
    )


def _merge(lake: Lake, batches: Sequence[str], version: str) -> int:
    """Publish the day partitions changed by `batches` and return their row count, which may be 0.

    Only the changes and the existing rows they may replace are shuffled. The remaining rows of
    those partitions are written by the tasks that read them.
    """
    table = lake.silver_firsts
    incoming = _select_index_columns(lake.bronze_stories.read_batches(batches))
    changes = materialize(
        find_changed_first_deliveries(table.read(), incoming, _FIELDS)
    )
    old_day = coalesce("old", "new")["published_date"]
    days = distinct_days(changes, "new.published_date", old_day)
    updates = changes.filter(isnotnull("old"))
    candidates, unchanged = split_by_keys(table.read(days=days), updates, "uuid")
    deduplicated = keep_first(
        candidates.unionByName(changes.select("uuid", "new.*")), order=_ORDER
    )
    merged = unchanged.unionByName(repartition_by_day(deduplicated))
    return table.publish(merged, version, days=days, probe=changes, arranged=True)
