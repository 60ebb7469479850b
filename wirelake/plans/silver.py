"""Silver layer: each story's first delivery, cleaned and joined to its source.

Silver records its lineage: the bronze batches, plus a `listings` batch for each catalogue version
used by any of its partitions. That batch holds a digest of the catalogue rows per join key, so a
refresh can detect which stories a new catalogue affects. The refresh looks them up in the narrow
`FirstDeliveries` table, and scans bronze only for new batches and the partitions it overwrites.

Silver is partitioned by publication date. Stories read from bronze are already partitioned that
way, so they are repartitioned only after caller-supplied extra steps, which may have shuffled them.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wirelake.errors import TableStateError
from wirelake.lake import Lake
from wirelake.lake.batches import BATCH_COLUMN, Days
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import keep_first
from wirelake.operators.enrich import (
    DEFAULT_ENRICHMENT_RULES,
    EnrichmentRules,
    enrich_stories,
    select_source_columns,
)
from wirelake.operators.frames import distinct_days, hash_sum, union_all
from wirelake.plans.firsts import STORED_ORDER, FirstDeliveries, track_first_deliveries
from wirelake.plans.in_place import attach_in_place, read_filtered_rows
from wirelake.schemas import ARRIVAL_ORDER
from wirelake.session import run_concurrently


def write_silver(
    lake: Lake,
    bronze: DataFrame | Sequence[str],
    catalogue: DataFrame,
    rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES,
    built_from: Collection[str] = (),
) -> int:
    """Overwrite silver from bronze stories, given as a DataFrame or as stored batch names.

    Empty input leaves silver unchanged. `built_from` records lineage: the names of the lake batches
    that represent the stories and the catalogue, if any.
    """
    if isinstance(bronze, DataFrame):
        order = STORED_ORDER if BATCH_COLUMN in bronze.columns else ARRIVAL_ORDER
        silver_df = enrich_stories(
            keep_first(bronze, order=order).drop(BATCH_COLUMN), catalogue, rules
        )
        deliveries, is_partitioned = bronze, False
    else:
        deduped_df = read_filtered_rows(
            lake.bronze_stories, partial(keep_first, order=STORED_ORDER), bronze
        )
        silver_df = enrich_stories(
            deduped_df.drop(BATCH_COLUMN), catalogue, rules, attach_in_place
        )
        deliveries = lake.bronze_stories.read_batches(bronze)
        is_partitioned = not rules.extra_steps
    # Only caller-supplied steps can produce empty output from non-empty input.
    probe_df = silver_df if rules.extra_steps else deliveries
    return lake.silver.overwrite(
        silver_df, probe=probe_df, built_from=built_from, arranged=is_partitioned
    )


def rebuild_silver(
    lake: Lake, catalogue: DataFrame, rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES
) -> int:
    """Rebuild silver from all stored bronze stories and return the number of rows written."""
    batches = lake.bronze_stories.batches()
    listing_batch = uuid4().hex
    return run_concurrently(
        lake.spark,
        partial(
            write_silver, lake, batches, catalogue, rules, [*batches, listing_batch]
        ),
        partial(_save_listing_digests, lake, catalogue, rules, listing_batch),
    )[0]


def refresh_silver(
    lake: Lake, catalogue: DataFrame, rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES
) -> set[date | None] | None:
    """Refresh silver incrementally by overwriting only affected partitions; return their dates.

    A partition is affected if new bronze batches alter its stories, or if the catalogue entry for
    one of them has changed. Change detection does not depend on silver's rows, so an interrupted
    refresh is safe to retry. If silver is missing, partially built or older than a bronze reload,
    it is fully rebuilt and `None` is returned.
    """
    batches = lake.bronze_stories.batches()
    processed_batches, listing_batches = _get_silver_lineage(lake, batches)
    if not processed_batches:
        rebuild_silver(lake, catalogue, rules)
        return None
    processed_deliveries = track_first_deliveries(lake, processed_batches)
    first_deliveries = track_first_deliveries(lake, batches)
    days = lake.silver.unfinished_days() | processed_deliveries.days_changed_since()
    changed_keys = _find_changed_keys(lake, listing_batches, catalogue, rules)
    if not changed_keys.isEmpty():
        days |= _find_affected_days(first_deliveries.read(), changed_keys, rules)
        listing_batches = {_save_listing_digests(lake, catalogue, rules, uuid4().hex)}
    _replace_days(
        lake, first_deliveries, days, catalogue, rules, {*batches, *listing_batches}
    )
    return days


def backfill_silver(
    lake: Lake,
    catalogue: DataFrame,
    first_day: date,
    last_day: date,
    rules: EnrichmentRules = DEFAULT_ENRICHMENT_RULES,
) -> int:
    """Backfill an inclusive range of publication dates with a different catalogue or rules.

    Uses only the bronze batches already processed into silver, so other partitions stay consistent.
    """
    batches = lake.bronze_stories.batches()
    processed_batches, listing_batches = _get_silver_lineage(lake, batches)
    if not batches:
        return 0
    if not processed_batches:
        raise TableStateError(
            "silver was not built from the stored bronze; rebuild it first"
        )
    days = [first_day + timedelta(n) for n in range((last_day - first_day).days + 1)]
    first_deliveries = track_first_deliveries(lake, processed_batches)
    listing_batches.add(_save_listing_digests(lake, catalogue, rules, uuid4().hex))
    return _replace_days(
        lake,
        first_deliveries,
        days,
        catalogue,
        rules,
        {*processed_batches, *listing_batches},
    )


def _replace_days(
    lake: Lake,
    first_deliveries: FirstDeliveries,
    days: Days,
    catalogue: DataFrame,
    rules: EnrichmentRules,
    lineage: Collection[str],
) -> int:
    silver_df = enrich_stories(
        first_deliveries.stories(days), catalogue, rules, attach_in_place
    )
    return lake.silver.overwrite_days(
        silver_df, days, built_from=lineage, arranged=not rules.extra_steps
    )


def _get_silver_lineage(
    lake: Lake, batches: Sequence[str]
) -> tuple[list[str], set[str]]:
    """Return the bronze `batches` and the listing batches that silver was built from.

    Both are empty if the lineage has no listing batch or references an unknown batch.
    """
    lineage = lake.silver.built_from()
    processed_batches = [batch for batch in batches if batch in lineage]
    listing_batches = lineage & set(lake.silver_listings.batches())
    return (
        (processed_batches, listing_batches)
        if listing_batches and {*processed_batches, *listing_batches} == lineage
        else ([], set())
    )


def _compute_listing_digests(catalogue: DataFrame, rules: EnrichmentRules) -> DataFrame:
    sources, (_, source_key) = select_source_columns(catalogue), rules.match_by.value
    by_key = sources.groupBy(col(source_key).alias("key"))
    return by_key.agg(hash_sum(sources.schema).alias("digest"))


def _save_listing_digests(
    lake: Lake, catalogue: DataFrame, rules: EnrichmentRules, name: str
) -> str:
    # A null-key sentinel matches nothing, but ensures a batch is written for an empty catalogue.
    sentinel_df = lake.spark.sql("SELECT CAST(NULL AS STRING) AS key")
    digests = union_all([_compute_listing_digests(catalogue, rules), sentinel_df])
    lake.silver_listings.append(digests, name, probe=sentinel_df)
    return name


def _find_changed_keys(
    lake: Lake,
    listing_batches: Collection[str],
    catalogue: DataFrame,
    rules: EnrichmentRules,
) -> DataFrame:
    """Return the join keys whose digest differs between the catalogue and any given batch."""
    digests = union_all(
        [
            lake.silver_listings.read_batches(listing_batches),
            _compute_listing_digests(catalogue, rules),
        ]
    )
    mismatches = (
        digests.groupBy("key", "digest")
        .count()
        .filter(col("count") <= len(listing_batches))
    )
    return materialize(mismatches.select("key").dropna())


def _find_affected_days(
    first_deliveries: DataFrame, keys: DataFrame, rules: EnrichmentRules
) -> set[date | None]:
    """Return the publication dates of first deliveries whose join key is in `keys`."""
    story_key, _ = rules.match_by.value
    key_dates = first_deliveries.select(
        col(story_key).alias("key"), "published_date"
    ).distinct()
    return set(
        distinct_days(key_dates.join(keys, "key", "left_semi"), "published_date")
    )
