"""Queries that run each corpus operator with production settings on the tables in a data directory.

Large outputs are returned as digests. Models are trained on a subset of the folds, so the
`held_out` rows give an unbiased evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    zeroifnull,
)

from wirelake.lake.scratch import materialize, scratch_path
from wirelake.llm import recipe
from wirelake.llm.corpus import in_fold, read_documents, tokenizer_file, word_count
from wirelake.llm.curriculum import mix_sources
from wirelake.llm.exact_dedup import find_exact_duplicates
from wirelake.llm.language_id import fit_language_identifier, identify_languages
from wirelake.llm.near_dedup import find_near_duplicates
from wirelake.llm.quality_classifier import fit_quality_model, score_quality
from wirelake.llm.quality_rules import check_quality
from wirelake.llm.secret_scan import BASE_DETECTORS, scan_secrets
from wirelake.llm.token_shards import read_token_shards, write_token_shards
from wirelake.llm.toxicity import score_toxicity


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for every document and flag those that pass the quality rule cascade."""
    # Drop `rejected_by`: rule order depends on timings, so the first failure is nondeterministic.
    return check_quality(read_documents(spark, data_dir)).drop("rejected_by")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the quality labels and predict each document's probability of being high quality."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, recipe.read_training_labels(spark, data_dir))
    return _with_prediction(score_quality(docs, model), recipe.QUALITY_THRESHOLD)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by curriculum and return each document's sampled word count and first position."""
    docs = read_documents(spark, data_dir)
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    mix = mix_sources(sizes, recipe.build_curriculum(), size=col("size"))
    return mix.filter(zeroifnull("epoch") == 0).select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        (col("uses") * col("size")).alias("taken"),
        "row.source",
        col("position").alias("first_position"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier and predict each document's language from its text alone."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(*recipe.LANGUAGE_TEST_FOLD)
    identifier = fit_language_identifier(docs.filter(~held_out))
    return identify_languages(docs, identifier).select(
        "doc_id",
        held_out.alias("held_out"),
        col("language").alias("lang_pred"),
        "score",
        "cross_entropy",
        col("rejected").alias("uncertain"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a lexicon from the toxicity labels, and score every document with it."""
    scores = score_toxicity(
        read_documents(spark, data_dir), recipe.build_lexicon(spark, data_dir)
    )
    return _with_prediction(scores, recipe.TOXICITY_THRESHOLD)


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token shards, read it back and checksum each document."""
    path = scratch_path(spark, "tokens")
    write_token_shards(
        read_documents(spark, data_dir),
        path,
        tokenizer_file(recipe.STORE_TOKENIZER_FILE),
    )
    stored_docs = read_token_shards(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace differences, and keep the first of each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle overlap and keep the first of each cluster."""
    return find_near_duplicates(read_documents(spark, data_dir))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip each document through byte-level BPE and hash its token ids and decoded text."""
    return recipe.tokenize_and_verify(read_documents(spark, data_dir)).drop("ids")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id",
        in_fold(*recipe.LABEL_TEST_FOLD).alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )
