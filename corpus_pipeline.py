"""Pipeline that turns raw documents into the token ids of a training mix.

Each stage consumes the previous stage's full output. Its result is written as Parquet to the shared
checkpoint directory and read back, so losing an executor only recomputes part of one stage.

Every stage processes untruncated text, treats null text as empty, and returns no rows for empty
input. All but the last pass the input columns through unchanged, regardless of name or content.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wirelake.lake.scratch import materialize
from wirelake.llm import recipe
from wirelake.llm.corpus import with_row_numbers, read_documents
from wirelake.llm.curriculum import mix_sources, to_training_order
from wirelake.llm.exact_dedup import drop_exact_duplicates
from wirelake.llm.near_dedup import drop_near_duplicates
from wirelake.llm.toxicity import drop_toxic
from wirelake.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a lexicon learned from the labels in `sf_dir`.

    Rows are scored on text alone, so duplicate rows get the same result. Empty texts are kept.
    """
    return drop_toxic(
        docs, recipe.build_lexicon(spark, sf_dir), recipe.TOXICITY_THRESHOLD
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the lowest id.

    Duplicate rows and empty texts are deduplicated too. Null ids sort last.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each cluster of near duplicates.

    Duplicate rows and texts without words are deduplicated too. Null ids sort last.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, according to the curriculum.

    Output files are in training order. A null source is treated as its own source, duplicate rows
    count as separate documents, and texts without words are never sampled.
    """
    return to_training_order(mix_sources(docs, recipe.build_curriculum()))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row to packed token `ids`, then decode them to compute a digest of the text.

    A document appears once per time it was sampled, and `row_no` is that row's zero-based position
    in the training order. An empty text has no ids.
    """
    return recipe.tokenize_and_verify(with_row_numbers(docs), "row_no")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, deduplicate, mix and tokenize the documents of a data folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)
