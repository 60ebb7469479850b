"""Naive Bayes classifier that predicts a story's category from its text.

Most words indicate a story's language rather than its subject and would dominate an unfiltered
model, so a chi-squared test selects the words that depend on the category. The model is a table and
scoring is a join, so it scales to any number of labels and words.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    min_by,
    struct,
    when,
    zeroifnull,
)

from wirelake.lake.scratch import materialize, materialize_with_metrics
from wirelake.models.words import distinct_words
from wirelake.operators.frames import union_all
from wirelake.operators.joins import skew_lookup_join

# Always keep this many top-scoring words, since few are significant in a small training set.
MIN_WORDS = 200
# Minimum document frequency for the chi-squared test to be meaningful.
MIN_STORIES = 3


def primary_category() -> Column:
    """Return a story's first category in lower case as `label`, or null if it has none."""
    return lower(get("categories", 0)).alias("label")


def train_category_model(labelled: DataFrame) -> DataFrame:
    """Train a model on `text` and `label` and return it as a table that can be saved and reused.

    Each row holds the `weight` of a `word` for a `label`, the label's log `prior`, and its
    normalisation `cost` per in-vocabulary word. An extra row with a null word holds the most
    frequent label.
    """
    label_counts, metrics = materialize_with_metrics(
        labelled.groupBy("label").agg(F.count("*").alias("stories")),
        labels=F.count("*"),
        stories=F.sum("stories"),
    )
    word_counts = materialize(
        labelled.select("label", explode(distinct_words("text")).alias("word"))
        .groupBy("word", "label")
        .agg(F.count("*").alias("uses"))
        .join(label_counts, "label")
    )
    vocabulary = materialize(
        _select_informative_words(word_counts, metrics["labels"], metrics["stories"])
    )
    selected = word_counts.join(vocabulary, "word").drop("stories")
    totals = label_counts.join(
        selected.groupBy("label").agg(F.sum("uses").alias("all")), "label", "left"
    )
    label_params = totals.select(
        "label",
        _log(col("stories")).alias("prior"),
        _log(zeroifnull("all") + vocabulary.count()).alias("cost"),
    )
    weights = selected.select("word", "label", _log(col("uses") + 1).alias("weight"))
    fallback_label = (
        label_counts.orderBy(desc("stories"), "label").limit(1).select("label")
    )
    return skew_lookup_join(union_all([weights, fallback_label]), label_params, "label")


def predict_categories(
    stories: DataFrame, model: DataFrame, key: str = "uuid"
) -> DataFrame:
    """Add the `predicted` category to stories that have a unique `key` and a `text` column.

    The prediction is the most likely label among those sharing a word with the story, falling back
    to the most frequent label. It is null only if the training set was empty.
    """
    weights = model.filter(isnotnull("word"))
    # Unit weights with a null label sum to each story's number of in-vocabulary words.
    unit_weights = weights.select("word", lit(1).alias("weight")).distinct()
    words = stories.select(key, explode(distinct_words("text")).alias("word"))
    known_word_count = F.max(when(isnull("label"), col("weight"))).over(
        Window.partitionBy(key)
    )
    predictions = (
        words.join(union_all([weights, unit_weights]), "word")
        .groupBy(key, "label", "prior", "cost")
        .agg(F.sum("weight").alias("weight"))
        .withColumn(
            "loss", known_word_count * col("cost") - col("prior") - col("weight")
        )
        .filter(isnotnull("label"))
        .groupBy(key)
        .agg(min_by("label", struct("loss", "label")).alias("predicted"))
    )
    fallback_label = model.filter(isnull("word")).select(F.min("label")).scalar()
    joined = stories.join(predictions, key, "left")
    return joined.withColumn("predicted", coalesce("predicted", fallback_label))


def _log(value: Column) -> Column:
    """Return the log scaled by 10**6 as a long, so summation order cannot affect ties."""
    return F.round(log(value) * 10**6).cast("long")


def _select_informative_words(
    word_counts: DataFrame, num_labels: int, num_stories: int | None
) -> DataFrame:
    """Select words with chi-squared over four sigma above chance, plus the top `MIN_WORDS`."""
    count = col("uses")
    label_share = col("stories") / lit(num_stories)
    chi_squared = F.sum(count / label_share * count) / F.sum(count) - F.sum(count)
    score = when(F.sum(count) >= MIN_STORIES, F.round(chi_squared, 6)).otherwise(0.0)
    scored = word_counts.groupBy("word").agg(score.alias("chi_squared"))
    dof = max(num_labels - 1, 0)
    significant = scored.filter(col("chi_squared") > dof + 4 * math.sqrt(2 * dof))
    top_words = scored.orderBy(desc("chi_squared"), "word").limit(MIN_WORDS)
    return significant.union(top_words).select("word").distinct()
