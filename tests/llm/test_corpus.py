from functools import partial

import pytest
from pyspark.sql.functions import col, lit, repeat, sha2

import corpus_pipeline
from tests.builders import configured, get_executed_plan
from wirelake.lake.scratch import materialize
from wirelake.llm import corpus
from wirelake.llm.corpus import kept_rows, with_row_numbers, row_key
from wirelake.operators.joins import split_by_keys


@pytest.fixture
def in_order(spark):
    """Return ordered documents whose later files are larger, so a scan reads those first."""
    text = repeat(sha2(col("id").cast("string"), 256), col("id").cast("int"))
    return spark.range(60, numPartitions=6).select(
        col("id").alias("doc_id"), text.alias("text")
    )


def test_tokenize_preserves_stored_row_order(spark, in_order):
    conflicting_columns = dict.fromkeys(
        ["_metadata", "file", "index", "row_no"], lit("other")
    )
    stored_df = materialize(in_order.withColumns(conflicting_columns))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        actual = (
            corpus_pipeline.tokenize(spark, stored_df, "")
            .select("doc_id", "row_no")
            .collect()
        )
    assert sorted(actual) == [(n, n) for n in range(60)]


def test_row_numbers_follow_input_order_for_non_file_source(in_order):
    numbered_df = with_row_numbers(in_order).select("doc_id", "row_no")
    assert sorted(numbered_df.collect()) == [(n, n) for n in range(60)]


def test_with_row_numbers_handles_empty_table(in_order):
    assert with_row_numbers(materialize(in_order.limit(0))).collect() == []


@pytest.mark.parametrize("max_words", [1, 8, 2**20])
def test_kept_rows_is_independent_of_filter_saturation(spark, monkeypatch, max_words):
    monkeypatch.setattr(
        corpus, "split_by_keys", partial(split_by_keys, max_words=max_words)
    )
    doc_id = col("id") % 500
    is_kept = ((col("id") < 500) & (doc_id % 3 > 0)).alias("kept")
    text = doc_id.cast("string").alias("text")
    flagged_df = materialize(
        spark.range(700).select(doc_id.alias("doc_id"), text, is_kept)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        df = kept_rows(flagged_df.drop("kept"), flagged_df.select(row_key(), "kept"))
        num_join_sides = 2
        assert (
            get_executed_plan(df).count("Exchange hashpartitioning(key")
            == num_join_sides
        )
    assert sorted(df.collect()) == [(n, str(n)) for n in range(500) if n % 3]
