"""Cross-lingual topic modelling and event detection on story text.

Ordinary words would cluster stories by language. Entity names are the same across languages, and
the feed identifies them by using them as keywords. Each story is therefore represented by the words
in its full text that are a keyword of at least two stories.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    log,
    max_by,
    sort_array,
    struct,
)

from wirelake.functions.stories import extracted_date, story_text
from wirelake.lake.scratch import materialize
from wirelake.models.mixture import fit_mixture, predict_topics, hash_terms
from wirelake.models.words import distinct_words
from wirelake.operators.dedup import deduplicate_stories, top_n_per_key
from wirelake.operators.frames import union_all
from wirelake.operators.joins import skew_lookup_join

TERMS_PER_TOPIC = 5
# Burst thresholds: the ratio of observed to expected mentions, and the log-likelihood ratio.
MIN_BURST_FACTOR = 3
MIN_BURST_EVIDENCE = 8


def find_mentions(deliveries: DataFrame) -> DataFrame:
    """Materialize each distinct story's `uuid`, `day`, `names` and their hash buckets, `slots`."""
    stories = materialize(deduplicate_stories(deliveries, "keywords", story_text()))
    keywords = stories.select(explode(distinct_words("keywords")).alias("name"))
    vocabulary = materialize(keywords.groupBy("name").count().filter(col("count") > 1))
    docs = stories.select("uuid", extracted_date().alias("day"), "text")
    words = docs.select("uuid", "day", explode(distinct_words("text")).alias("name"))
    return materialize(
        union_all([words.join(vocabulary, "name", "left_semi"), docs.drop("text")])
        .groupBy("uuid", "day")
        .agg(sort_array(collect_list("name")).alias("names"))
        .select("*", hash_terms("names"))
    )


def assign_topics(
    mentions: DataFrame, topics: int = 12, tolerance: float = 0.005
) -> DataFrame:
    """Return each story's `topic`, the topic's top names as `topic_terms`, and `topic_weight`.

    All three are null for a story that mentions no names.
    """
    assignments = materialize(
        predict_topics(mentions, fit_mixture(mentions, topics, tolerance))
    )
    term_counts = (
        assignments.join(mentions, "uuid")
        .select("topic", explode("names").alias("name"))
        .groupBy("topic", "name")
        .count()
    )
    top_terms = top_n_per_key(
        term_counts, ["topic"], [desc("count"), "name"], TERMS_PER_TOPIC, "rank"
    )
    sorted_terms = sort_array(collect_list(struct("rank", "name")))["name"]
    labels = top_terms.groupBy("topic").agg(
        array_join(sorted_terms, ", ").alias("topic_terms")
    )
    labelled = assignments.join(broadcast(labels), "topic", "left")
    return labelled.select("uuid", "topic", "topic_terms", "topic_weight")


def assign_events(mentions: DataFrame) -> DataFrame:
    """Return the stories that mention a name on the day of a burst, with that name as `event`.

    A burst is a day on which a name far exceeds its expected share of mentions, as measured by a
    Poisson likelihood ratio. If a story matches several bursts, the highest-scoring one is used.
    """
    exploded = mentions.select("uuid", "day", explode("names").alias("name"))
    daily_counts = materialize(exploded.groupBy("name", "day").count())
    total = daily_counts.select(F.sum("count")).scalar()
    day_shares = daily_counts.groupBy("day").agg(
        (F.sum("count") / total).alias("day_share")
    )
    observed = col("count")
    expected = col("usual")
    bursts = materialize(
        skew_lookup_join(daily_counts, day_shares, "day")
        .withColumn(
            "usual", F.sum(observed).over(Window.partitionBy("name")) * col("day_share")
        )
        .withColumn(
            "evidence", observed * log(observed / expected) - observed + expected
        )
        .filter(
            (observed >= MIN_BURST_FACTOR * expected)
            & (col("evidence") >= MIN_BURST_EVIDENCE)
        )
    )
    top_event = max_by("name", struct("evidence", "name")).alias("event")
    return exploded.join(bursts, ["name", "day"]).groupBy("uuid").agg(top_event)
