"""Upserts that merge a batch into a target table by key.

Each merge publishes a new table version, so the previous one stays readable if the merge fails.
It returns one row per affected key with its `action`: `inserted` or `updated`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, nvl2, struct, when

from wirelake.lake import AppendTable, Lake, VersionedTable
from wirelake.lake.layout import PUBLICATION_PARTITION_COLUMNS
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import keep_last
from wirelake.operators.frames import distinct_days, in_days, union_all
from wirelake.operators.joins import skew_lookup_join, prefilter_by_keys
from wirelake.plans.quarantine import load_with_quarantine, quarantine_rows
from wirelake.schemas import DELIVERY_KEY, SOURCE_WITH_EXTRA_KEYS
from wirelake.sources.feed import source_records


def latest_stories(lake: Lake) -> VersionedTable:
    """Return the table that holds the latest version of each story."""
    return VersionedTable(lake, "silver/latest_stories", PUBLICATION_PARTITION_COLUMNS)


def known_sources(lake: Lake) -> VersionedTable:
    """Return the table that holds the latest version of every source ever listed."""
    return VersionedTable(lake, "silver/known_sources")


def upsert_stories(lake: Lake, deliveries: DataFrame) -> DataFrame:
    """Upsert bronze stories into `latest_stories` by uuid, skipping rows with a null uuid.

    The latest delivery of each uuid is inserted, or replaces the entire existing row if it was
    extracted strictly later. Only date partitions that gain or lose a row are rewritten.
    """
    table = latest_stories(lake)
    valid_df = deliveries.filter(isnotnull("uuid"))
    if not table.batches():
        table.publish(keep_last(valid_df), probe=valid_df)
        return table.read().select("uuid", lit("inserted").alias("action"))

    target_df = table.read()
    batch_df = materialize(keep_last(valid_df))
    existing_df = prefilter_by_keys(target_df, batch_df, "uuid").select(
        "uuid", struct("extracted_at", "published_date").alias("_stored")
    )
    is_newer = isnull("_stored") | (col("extracted_at") > col("_stored.extracted_at"))
    upserts_df = materialize(
        batch_df.join(existing_df, "uuid", "left").filter(is_newer)
    )

    previous_date = nvl2("_stored", "_stored.published_date", "published_date")
    days = distinct_days(upserts_df, "published_date", previous_date)
    updates_df = upserts_df.filter(isnotnull("_stored"))
    unchanged_df = target_df.filter(in_days("published_date", days)).join(
        updates_df, "uuid", "left_anti"
    )
    table.publish(
        union_all([unchanged_df, upserts_df.drop("_stored")]),
        days=days,
        probe=upserts_df,
    )
    return upserts_df.select("uuid", _merge_action(isnotnull("_stored")))


def upsert_sources(lake: Lake, responses: DataFrame) -> DataFrame:
    """Upsert a catalogue reload into `known_sources`, retaining sources missing from the reload.

    The latest record for each source id replaces all existing rows with that id. Invalid responses
    and records with a null id are quarantined.
    """
    table = known_sources(lake)
    quarantine_table = AppendTable(lake, f"quarantine/{lake.feed}/sources_without_id")

    def merge(parsed_df: DataFrame) -> DataFrame:
        records = source_records(parsed_df)
        quarantine_rows(
            quarantine_table, records.filter(isnull("source_id")), DELIVERY_KEY
        )
        valid_df = records.filter(isnotnull("source_id"))
        batch_df = materialize(keep_last(valid_df, ["source_id"]).drop(*DELIVERY_KEY))
        table.declare(batch_df.schema)
        target_df = table.read()
        table.publish(
            union_all([target_df.join(batch_df, "source_id", "left_anti"), batch_df]),
            probe=batch_df,
        )
        existing_ids = target_df.select(
            "source_id", lit(True).alias("_stored")
        ).distinct()
        joined_df = batch_df.join(existing_ids, "source_id", "left")
        return joined_df.select("source_id", _merge_action(isnotnull("_stored")))

    return load_with_quarantine(
        lake.rejected_sources, responses, SOURCE_WITH_EXTRA_KEYS, merge
    )


def with_merge_actions(
    merged_df: DataFrame, actions: DataFrame, join_key: str
) -> DataFrame:
    """Add each row's merge `action` to a merged table, using `kept` for unchanged rows."""
    return skew_lookup_join(merged_df, actions, join_key).fillna({"action": "kept"})


def _merge_action(is_matched: Column) -> Column:
    return when(is_matched, "updated").otherwise("inserted").alias("action")
