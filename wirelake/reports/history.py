"""Point-in-time views and change history for stories, the catalogue and gold counts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    get,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    unhex,
    unix_date,
    when,
)

from wirelake.functions.stories import extracted_date, published_text, source_domain
from wirelake.functions.text import true_condition_names
from wirelake.functions.times import MINUTE, period_number
from wirelake.lake.scratch import materialize
from wirelake.operators.counts import (
    compare_counts,
    count_by_domain,
    domain_counts_to_sources,
)
from wirelake.operators.dedup import deduplicate_stories
from wirelake.operators.sequences import with_preceding_rows, with_running_total
from wirelake.operators.snapshots import (
    filter_as_of,
    build_snapshot_timeline,
    snapshot_as_of,
    with_effective_snapshot,
)
from wirelake.schemas import ARRIVAL_ORDER, DELIVERY_KEY, EDITION_KEY, SOURCE


def get_stories_as_of(
    deliveries: DataFrame, as_of: datetime, *columns: str
) -> DataFrame:
    """Return `columns` from each uuid's first delivery, with its delivery count up to `as_of`."""
    return (
        filter_as_of(deliveries, as_of)
        .groupBy("uuid")
        .agg(
            min_by(struct(*columns), struct(*ARRIVAL_ORDER)).alias("first"),
            count_distinct(*DELIVERY_KEY).alias("deliveries"),
        )
        .select("uuid", "first.*", "deliveries")
    )


def compare_counts_as_of(
    deliveries: DataFrame, snapshots: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Compare gold counts at two timestamps, using the catalogue snapshot in effect at each."""
    if later < earlier:
        raise ValueError(f"{later} is before {earlier}")
    is_early = (col("extracted_at") <= earlier).alias("is_early")
    stories = deduplicate_stories(
        filter_as_of(deliveries, later), source_domain(), is_early
    )
    by_domain = materialize(count_by_domain(stories, "is_early"))
    return compare_counts(
        domain_counts_to_sources(
            by_domain.filter("is_early"), snapshot_as_of(snapshots, earlier)
        ),
        domain_counts_to_sources(by_domain, snapshot_as_of(snapshots, later)),
    )


def source_changes(snapshots: DataFrame) -> DataFrame:
    """Return the sources `added`, `removed` or `changed` per snapshot, with old and new domains.

    A source may have several rows in a snapshot. To avoid collecting them into sets to compare,
    each row is emitted twice: as new in its own snapshot and as old in the next.
    """
    as_new = struct(
        when(col("snapshot_no") > 1, col("snapshot_at")).alias("snapshot_at"),
        lit(True).alias("is_new"),
    )
    as_old = struct(
        col("next_snapshot_at").alias("snapshot_at"), lit(False).alias("is_new")
    )
    was_listed = col("was_listed")
    is_listed = col("is_listed")
    change_type = when(~F.max(was_listed), "added").when(~F.max(is_listed), "removed")
    return (
        _with_snapshot_timeline(snapshots)
        .select(*SOURCE.names, inline(array(as_new, as_old)))
        .filter(isnotnull("snapshot_at"))
        .groupBy("snapshot_at", *SOURCE.names)
        .agg(F.max("is_new").alias("is_listed"), (~F.min("is_new")).alias("was_listed"))
        .groupBy("snapshot_at", "source_id")
        .agg(
            change_type.when(F.max(was_listed != is_listed), "changed").alias("change"),
            F.min(when(was_listed, col("domain"))).alias("old_domain"),
            F.min(when(is_listed, col("domain"))).alias("new_domain"),
        )
        .filter(isnotnull("change"))
    )


def source_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a row per source version and run of consecutive snapshots.

    `valid_to` is the time of the next snapshot without the version, or null while it is current.
    """
    window = Window.partitionBy(*SOURCE.names).orderBy("snapshot_no")
    streak_id = col("snapshot_no") - F.row_number().over(window)
    return (
        _with_snapshot_timeline(snapshots)
        .distinct()
        .withColumn("run", streak_id)
        .groupBy(*SOURCE.names, "run")
        .agg(
            F.min("snapshot_at").alias("valid_from"),
            max_by("next_snapshot_at", "snapshot_no").alias("valid_to"),
        )
        .drop("run")
    )


def sources_at_arrival(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Left join each story by domain to the snapshot in effect at its first extraction."""
    stories = with_effective_snapshot(
        deduplicate_stories(deliveries, source_domain()), snapshots
    )
    sources = snapshots.select(
        col("domain").alias("source_domain"),
        col("extracted_at").alias("snapshot_at"),
        "source_id",
        col("categories").alias("source_categories"),
    )
    joined = stories.join(sources, ["source_domain", "snapshot_at"], "left")
    return joined.select("uuid", "extracted_at", *sources.columns)


def revisions(deliveries: DataFrame) -> DataFrame:
    """Return each delivery that differs from the story's previous one, with the changed fields."""
    fields = ["title", "description", "url", "published"]
    minute_bucket = period_number("extracted_at", MINUTE)
    window_args = {"keys": ["uuid"], "order": ARRIVAL_ORDER, "chunk": minute_bucket}
    versions = deliveries.filter(isnotnull("uuid")).select(
        "uuid",
        *ARRIVAL_ORDER,
        "title",
        # The description is only used for comparison, so shuffle its hash instead of the full text.
        unhex(sha2("description", 256)).alias("description"),
        "url",
        published_text().alias("published"),
    )
    with_previous = with_preceding_rows(
        versions.distinct(), "earlier", fields, 1, **window_args
    )
    previous = get("earlier", 0)
    changed_fields = true_condition_names(
        {c: ~previous[c].eqNullSafe(col(c)) for c in fields}
    )
    changes = with_previous.filter(
        previous.isNotNull() & (changed_fields != "")
    ).select(
        "uuid",
        *ARRIVAL_ORDER,
        changed_fields.alias("changed_fields"),
        previous["title"].alias("old_title"),
        col("title").alias("new_title"),
    )
    return with_running_total(
        materialize(changes), "before", lit(1), **window_args
    ).select(
        "uuid",
        (col("before") + 1).cast("int").alias("revision_no"),
        "extracted_at",
        "changed_fields",
        "old_title",
        "new_title",
    )


def listing_streaks(deliveries: DataFrame) -> DataFrame:
    """Return consecutive-day streaks per story and edition, with the best first-page position."""
    group_keys = ["uuid", *EDITION_KEY]
    first_page_position = when(col("page") == 1, col("position"))
    daily_listings = (
        deliveries.filter(isnotnull("uuid"))
        .groupBy(*group_keys, extracted_date())
        .agg(
            count_distinct(*DELIVERY_KEY).alias("deliveries"),
            F.min(first_page_position).alias("best_position"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("extracted_date")
    )
    return (
        daily_listings.withColumn("spell", unix_date("extracted_date") - row_number)
        .groupBy(*group_keys, "spell")
        .agg(
            F.min("extracted_date").alias("first_date"),
            F.max("extracted_date").alias("last_date"),
            F.sum("deliveries").alias("deliveries"),
            F.min("best_position").alias("best_position"),
        )
        .drop("spell")
    )


def _with_snapshot_timeline(snapshots: DataFrame) -> DataFrame:
    """Drop rows with a null source id and add the snapshot timeline columns."""
    versions = snapshots.filter(isnotnull("source_id")).select(
        *SOURCE.names, col("extracted_at").alias("snapshot_at")
    )
    return versions.join(materialize(build_snapshot_timeline(snapshots)), "snapshot_at")
