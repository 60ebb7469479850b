import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from wirelake.llm.quality_classifier import (
    Ftrl,
    HashedNgrams,
    fit_quality_model,
    score_quality,
)


def make_sample_text(doc_id, lang="aa"):
    """Generate a sample text; every fourth ID is low quality (pipe-separated or repeated words)."""
    words = generate_text(doc_id, lang=lang).split()
    if doc_id % 8 == 0:
        return " | ".join(words)
    return " ".join(word for word in words for _ in range(5 if doc_id % 8 == 4 else 1))


@pytest.fixture(scope="module")
def corpus(spark):
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 0),
        (201, None),
        (1, 1),
    ]
    docs_df = make_documents_df(spark, [(n, make_sample_text(n)) for n in range(300)])
    return docs_df, spark.createDataFrame(labels, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(corpus):
    return fit_quality_model(*corpus, rows_per_shard=70)


def test_model_generalizes_to_unseen_texts_and_languages(spark, model):
    unseen_docs = [
        (n, make_sample_text(n, "aa" if n < 1100 else "cc")) for n in range(1000, 1200)
    ]
    scores = collect_by_id(score_quality(make_documents_df(spark, unseen_docs), model))
    assert all((row.score > 0.5) == (doc_id % 4 > 0) for doc_id, row in scores.items())


def test_training_is_independent_of_partitioning(corpus, model):
    docs_df, labels_df = corpus
    retrained_model = fit_quality_model(
        docs_df.repartition(7), labels_df.repartition(2), rows_per_shard=70
    )
    assert np.array_equal(model.weights, retrained_model.weights)


def test_edge_case_scores_are_probabilities_and_empty_texts_use_only_bias(spark, model):
    scores = collect_by_id(
        score_quality(make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), model)
    )
    assert all(0 <= row.score <= 1 for row in scores.values())
    bias_only_score = pytest.approx(1 / (1 + math.exp(-model.weights[0])))
    assert [scores[n].score for n in range(3)] == [bias_only_score] * 3


def test_all_scores_are_one_half_without_labels(corpus):
    docs_df, labels_df = corpus
    scores_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df.limit(0)))
    assert {row.score for row in scores_df.collect()} == {0.5}


def test_features_are_independent_of_other_texts_in_batch():
    indices, values, offsets = HashedNgrams().of(pa.array(["a b", "b b c", "", "c"]))
    single_indices, single_values, _ = HashedNgrams().of(pa.array(["b b c"]))
    assert indices[offsets[1] : offsets[2]].tolist() == single_indices.tolist()
    assert values[offsets[1] : offsets[2]].tolist() == single_values.tolist()


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(alpha=0.3, l1=0, l2=0)
    state = np.zeros((2, 6))
    weights = np.zeros(6)
    squared_gradient_sums = np.zeros(6)
    for label in rng.integers(0, 2, 50):
        indices = rng.choice(6, 3, replace=False)
        values = rng.random(3)
        optimizer.learn(state, indices, values, label)
        gradient = (1 / (1 + math.exp(-weights[indices] @ values)) - label) * values
        squared_gradient_sums[indices] += gradient**2
        weights[indices] -= (
            0.3 / (1 + np.sqrt(squared_gradient_sums[indices])) * gradient
        )
    assert optimizer.weights(*state) == pytest.approx(weights)
    assert not Ftrl(l1=1000).weights(*state).any()
