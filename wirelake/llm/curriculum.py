"""Source mixing with weights that vary over a training run, using only DataFrame functions.

A source's schedule lists its weights at evenly spaced knots from the start (0) to the end (1) of
the run, with linear interpolation in between. Its integral determines the source's share of the
words, and its cumulative integral how many should be consumed by each point in the run. The
source's documents repeat in the same random order every epoch, and each is positioned where this
cumulative demand reaches the document's midpoint.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    element_at,
    explode_outer,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    substring,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wirelake.lake.scratch import materialize
from wirelake.llm.corpus import doc_id, word_count
from wirelake.operators.sequences import with_running_total

# Adds a `schedule` column of two or more weights to a DataFrame with one row per `source`.
Scheduler = Callable[[DataFrame], DataFrame]


def schedules_by_name(schedules: Mapping[str | None, Sequence[float]]) -> Scheduler:
    """Return a scheduler that assigns schedules by source name. Unlisted sources get weight 0."""
    schedule = _schedule_to_column([0])
    for source, weights in schedules.items():
        schedule = when(
            col("source").eqNullSafe(source), _schedule_to_column(weights)
        ).otherwise(schedule)
    return lambda sources: sources.withColumn("schedule", schedule)


def schedules_round_robin(*schedules: Sequence[float]) -> Scheduler:
    """Return a round-robin scheduler over the sources sorted by code point, nulls last."""

    def assign_schedules(sources: DataFrame) -> DataFrame:
        ranked = with_running_total(
            sources.withColumn("unnamed", isnull("source")),
            "rank",
            lit(1),
            keys=[],
            order=["source"],
            chunk=struct("unnamed", substring("source", 1, 2)),
        )
        schedule_idx = (col("rank") % len(schedules)).cast("int")
        schedule = get(array(*map(_schedule_to_column, schedules)), schedule_idx)
        return ranked.select(*sources.columns, schedule.alias("schedule"))

    return assign_schedules


def _schedule_to_column(weights: Sequence[float]) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("a schedule needs finite weights, none of them negative")
    knots = list(weights) * (2 if len(weights) == 1 else 1)
    return array(*[lit(float(weight)) for weight in knots])


def mix_sources(
    docs: DataFrame,
    scheduler: Scheduler,
    *,
    size: Column | None = None,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    lanes: int = 4096,
) -> DataFrame:
    """Return one row per use of a document, range-sorted by its `position` in the run (0 to 1).

    The mix targets `budget` times the corpus size; `size` defaults to the word count. Each source's
    `target` is capped at `max_epochs` times its `source_size`, and any shortfall is redistributed
    to the other sources by weight. Documents are never split, so a source misses its target by at
    most half a document. Each source is hashed into `lanes` buckets, so no task sorts all of it.

    `row` is the full input row, `epoch` is the zero-based index of this use, and `uses` is the
    total number of uses. Unused documents, including those with no words, appear once at the end
    with a null `epoch` and `position`. Null is treated as a regular source, and duplicate rows as
    separate documents. The result does not depend on how the input is partitioned.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"),
        doc_id(),
        col("source").cast("string").alias("source"),
        zeroifnull(word_count() if size is None else size).cast("long").alias("size"),
    ).withColumn("turn", xxhash64(lit(seed), "doc_id", "size"))
    keyed_docs = keyed_docs.withColumn(
        "lane", struct("source", pmod("turn", lit(lanes)).alias("n"))
    )

    bucket_sizes = materialize(
        keyed_docs.groupBy("lane").agg(F.sum("size").alias("lane_size"))
    )
    sources = bucket_sizes.groupBy("lane.source").agg(
        F.sum("lane_size").alias("source_size")
    )
    targets = _with_targets(scheduler(sources), budget, max_epochs)
    source_window = Window.partitionBy("lane.source").orderBy("lane.n")
    bucket_offsets = (
        bucket_sizes.withColumn("lane_start", _sum_before("lane_size", source_window))
        .join(targets, col("lane.source").eqNullSafe(col("source")))
        .drop("source")
    )

    bucket_window = Window.partitionBy("lane").orderBy("turn", "doc_id")
    midpoint = col("lane_start") + _sum_before("size", bucket_window) + col("size") / 2
    num_epochs = ceil((col("target") - col("middle")) / col("source_size"))
    num_uses = (
        when(col("size") > 0, greatest(num_epochs, lit(0))).otherwise(0).cast("int")
    )
    epochs = when(col("uses") > 0, sequence(lit(0), col("uses") - 1))
    exploded_docs = (
        keyed_docs.join(bucket_offsets, "lane")
        .withColumn("middle", midpoint)
        .withColumn("uses", num_uses)
        .withColumn("epoch", explode_outer(epochs))
    )
    target_fraction = try_divide(
        col("epoch") * col("source_size") + col("middle"), col("target")
    )
    return (
        _with_position(exploded_docs, target_fraction)
        .orderBy(asc_nulls_last("position"), "turn", "source")
        .select("row", "size", "source_size", "target", "uses", "epoch", "position")
    )


def _sum_before(value_col: str, window: WindowSpec) -> Column:
    return zeroifnull(
        F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `demand`, the schedule's cumulative integral at each knot, and `target`."""
    num_steps = F.size("schedule") - 1

    def add_trapezoid(areas: Column, step: Column) -> Column:
        height = (get("schedule", step - 1) + get("schedule", step)) / 2
        return array_append(areas, get(areas, step - 1) + height / num_steps)

    initial_areas = array(lit(0)).cast("array<double>")
    demand = aggregate(sequence(lit(1), num_steps), initial_areas, add_trapezoid)
    sources = materialize(sources.withColumn("demand", demand))
    weight = element_at("demand", -1)
    cap = col("source_size") * max_epochs

    # Water-filling: raise the scale (words per unit of weight) until no more sources hit their cap.
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast("double"),
        ).first()
        if (
            not uncapped_weight
            or (new_scale := (budget * corpus_size - capped_size) / uncapped_weight)
            <= scale
        ):
            return sources.withColumn(
                "target", least(weight * scale, cap.cast("double"))
            )
        scale = new_scale


def _with_position(df: DataFrame, target_fraction: Column) -> DataFrame:
    """Add `position`: where in the run the source reaches `target_fraction` of its target."""
    num_steps = F.size("schedule") - 1
    step = col("step")
    num_prior_knots = F.size(
        F.filter("demand", lambda knot_area: knot_area < col("area"))
    )
    residual = (col("area") - get("demand", step)) * num_steps
    weight = get("schedule", step)
    slope = get("schedule", step + 1) - weight
    # Solve weight * x + slope * x * x / 2 = residual in a form that also holds for zero slope.
    sqrt_discriminant = sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0)))
    return (
        df.withColumn("area", target_fraction * element_at("demand", -1))
        .withColumn("step", least(greatest(num_prior_knots, lit(1)), num_steps) - 1)
        .withColumn(
            "position",
            (step + try_divide(2 * residual, weight + sqrt_discriminant)) / num_steps,
        )
    )


def to_training_order(mix: DataFrame) -> DataFrame:
    """Return the original rows from a `mix_sources` result in training order, once per use."""
    return mix.filter(isnotnull("epoch")).select("row.*")
