import hashlib
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tests.comparison import assert_matches_statement, sample_dir
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    replace_random_words,
    generate_text,
    write_corpus,
)
from wirelake.lake.scratch import materialize
from wirelake.llm import queries
from wirelake.llm.corpus import read_documents, read_labels
from wirelake.registry import discover_queries

QUERIES = discover_queries(queries)

CLEAN_DOCS = [(100 + n, generate_text(n), "aa", f"source{n % 3}") for n in range(30)]
# The insults and the credential are synthetic test data.
DIRTY_DOCS = [
    (200, f"{generate_text('rude')} you 1d10t, you moron", "aa", "source0"),
    (201, generate_text(1).replace(" ", "\n"), "aa", "source1"),
    (202, replace_random_words(generate_text(2), 0, 1), None, None),
    (203, 'é token = "0123456789abcdef"', "aa", "source2"),
]
EDGE_CASE_DOCS = [
    (n, text, None if n % 2 else "bb", None) for n, text in enumerate(EDGE_CASE_TEXTS)
]
DOCUMENTS = [
    *CLEAN_DOCS,
    *DIRTY_DOCS,
    *EDGE_CASE_DOCS,
    CLEAN_DOCS[0],
    (None, generate_text("no id"), "aa", ""),
    (None,) * 4,
]
LABELS = [
    (100, 1, 0),
    (100, 1, 0),
    (101, None, None),
    (102, 1, 0),
    (None, 0, 1),
    (200, 0, 1),
]
LABELS += [(n, n % 2, 0) for n in range(3)] + [(999, 1, 1)]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), DOCUMENTS, LABELS)


@pytest.fixture(scope="module")
def no_documents_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_one_result_per_edge_case_row(spark, odd_dir, name):
    rows = QUERIES[name](spark, odd_dir).collect()
    assert Counter(row.doc_id for row in rows) == Counter(row[0] for row in DOCUMENTS)


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, no_documents_dir, query):
    assert query(spark, no_documents_dir).collect() == []


def test_exact_duplicates_match_reference_sql(spark):
    assert_matches_statement(spark, queries.exact_duplicates, sample_dir("sf0.01"))


def test_tokens_decode_to_original_text(spark, odd_dir):
    results = collect_by_id(queries.byte_pair_tokens(spark, odd_dir))
    for doc_id, text, *_ in (*EDGE_CASE_DOCS, *DIRTY_DOCS):
        assert (
            results[doc_id].decoded_sha256
            == hashlib.sha256((text or "").encode()).hexdigest()
        )
        assert (results[doc_id].n_tokens > 0) == bool(text)


def test_secret_spans_are_counted_and_listed(spark, odd_dir):
    results = collect_by_id(queries.leaked_secrets(spark, odd_dir))
    expected_spans = "assign:2:27,hex:11:27"
    assert results[203][1:] == (
        1,
        0,
        1,
        hashlib.sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    assert results[0][1:] == (0, 0, 0, hashlib.sha256().hexdigest(), "")


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_recall_meets_threshold_for_both_classes(spark, query, label):
    data_dir = sample_dir("sf0.1")
    rows = query(spark, data_dir).join(read_labels(spark, data_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for true_class in (0, 1):
        predictions = [
            row.predicted for row in rows if row.held_out and row[label] == true_class
        ]
        assert predictions.count(true_class) >= 0.9 * len(predictions) > 0


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.toxicity_scores, queries.document_languages],
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory, query):
    def run_query(corrupt_holdout):
        docs, labels = [], []
        for n in range(120):
            crc = zlib.crc32(b"%d" % n)
            lang = "aa" if n % 4 else "bb"
            label = int((lang == "bb") != (corrupt_holdout and crc % 5 == 0))
            docs.append(
                (
                    n,
                    generate_text(n, lang=lang),
                    "zz" if corrupt_holdout and crc % 4 == 2 else lang,
                    "s",
                )
            )
            labels.append((n, label, label))
        return collect_by_id(
            query(spark, write_corpus(tmp_path_factory.mktemp("folds"), docs, labels))
        )

    assert run_query(corrupt_holdout=True) == run_query(corrupt_holdout=False)


def test_held_out_language_accuracy_meets_threshold(spark):
    data_dir = sample_dir("sf0.01")
    held_out_df = queries.document_languages(spark, data_dir).filter("held_out")
    rows = held_out_df.join(read_documents(spark, data_dir), "doc_id").collect()
    assert all(zlib.crc32(b"%d" % row.doc_id) % 4 == 2 for row in rows)
    assert sum(row.lang_pred == row.lang for row in rows) >= 0.98 * len(rows) > 0


def test_each_pipeline_stage_outputs_expected_documents(spark, odd_dir):
    docs_df, id_counts = read_documents(spark, odd_dir), [
        Counter(row[0] for row in DOCUMENTS)
    ]
    input_rows = {(*row, *CONFLICTING_COLUMNS) for row in DOCUMENTS}
    for _, stage in corpus_pipeline.STAGES:
        assert set(map(tuple, docs_df.collect())) <= input_rows
        docs_df = materialize(stage(spark, docs_df, odd_dir))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    raw, non_toxic, exact_deduped, near_deduped, mixed, encoded = id_counts
    assert raw - non_toxic == {200: 1}
    assert non_toxic - exact_deduped == {1: 1, 100: 1, 201: 1, None: 1}
    assert exact_deduped - near_deduped == {2: 1, 202: 1}
    assert set(mixed) <= set(near_deduped) and max(mixed.values()) == 3
    assert encoded == mixed
