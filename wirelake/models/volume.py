"""Daily forecasts of new story volume per edition.

A forecast is the edition's level multiplied by a day-of-week factor. A single edition is too noisy
to estimate weekly seasonality, so the factors are pooled across editions. Weights decay
exponentially with age so that the level tracks slow drift, and the level is averaged on a
square-root scale to limit the effect of an unusually large extraction.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    date_sub,
    datediff,
    explode,
    flatten,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    weekday,
)

from wirelake.functions.stories import extracted_date
from wirelake.lake.scratch import materialize
from wirelake.operators.dedup import deduplicate_stories
from wirelake.schemas import EDITION_KEY

# Half-life of an observation's weight, in days.
HISTORY_DAYS = 28


def new_stories_per_day(deliveries: DataFrame) -> DataFrame:
    """Count `stories` by the edition and UTC `day` of their first delivery."""
    stories = deduplicate_stories(deliveries, *EDITION_KEY)
    by_day = stories.groupBy(*EDITION_KEY, extracted_date().alias("day"))
    return by_day.agg(count("*").alias("stories"))


def forecast_volume(
    daily_counts: DataFrame, first_day: date, horizon_days: int = 7
) -> DataFrame:
    """Return each edition's `forecast` for `horizon_days`, fitted only on days before `first_day`.

    `actual_count` holds the observed count for days that have passed. The full history is used,
    except for weeks with no stories in any edition, which are treated as ingestion gaps.
    """
    daily_counts = materialize(daily_counts)
    is_past = col("day") < first_day
    past_counts = daily_counts.filter(is_past)
    weeks_back = ceil(datediff(lit(first_day), "day") / 7).cast("int")
    week_start = date_sub(lit(first_day), 7 * weeks_back)
    min_day, max_day = (
        past_counts.select(agg_fn("day")).scalar() for agg_fn in (F.min, F.max)
    )
    forecast_dates = sequence(
        lit(first_day), lit(first_day + timedelta(horizon_days - 1))
    )
    active_weeks = past_counts.select(collect_set(week_start)).scalar()
    history_dates = flatten(
        transform("weeks", lambda start: sequence(start, start + 6))
    )
    date_spine = materialize(
        past_counts.select(*EDITION_KEY)
        .distinct()
        .withColumn("weeks", active_weeks)
        .select(
            *EDITION_KEY, explode(concat(history_dates, forecast_dates)).alias("day")
        )
        .filter(col("day") >= min_day)
        .join(daily_counts, [*EDITION_KEY, "day"], "left")
        .fillna(0, "stories")
        .withColumn("weekday", weekday("day"))
        .withColumn("weight", F.pow(0.5, datediff(max_day, "day") / HISTORY_DAYS))
    )
    history = date_spine.filter(is_past)

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("weight") * value), F.sum("weight"))

    seasonality = history.groupBy("weekday").agg(
        weighted_mean(col("stories")).alias("factor")
    )
    levels = (
        history.join(seasonality.filter(col("factor") > 0), "weekday")
        .groupBy(*EDITION_KEY)
        .agg(
            (weighted_mean(sqrt(col("stories") / col("factor"))) ** 2).alias("level"),
            avg("factor").alias("usual_factor"),
        )
    )
    return (
        date_spine.filter(~is_past)
        .join(levels, list(EDITION_KEY), "left")
        .join(seasonality, "weekday", "left")
        .select(
            *EDITION_KEY,
            col("day").alias("forecast_date"),
            col("stories").alias("actual_count"),
            (col("level") * coalesce("factor", "usual_factor")).alias("forecast"),
        )
        .fillna(0, "forecast")
    )
