import math
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from wirelake.llm import language_id
from wirelake.llm.language_id import fit_language_identifier, identify_languages


def fit(spark, rows, **kwargs):
    docs = spark.createDataFrame(rows, "text string, lang string")
    return fit_language_identifier(docs, **kwargs)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (generate_text(n, 40, lang), lang) for n in range(600) for lang in ("aa", "bb")
    ]
    edge_cases = [(generate_text(0, 40, "cc"), None), (None, "aa"), ("12 34", "digits")]
    return fit(spark, rows + edge_cases, calibrate_one_in=2)


def entropy_by_brute_force(train_texts, text, order):
    def ngrams(doc):
        padded = "^" * (order - 2) + f" {doc} "
        return [padded[i : i + order] for i in range(len(padded) - order + 1)]

    counts_by_order = [Counter(ngram for doc in train_texts for ngram in ngrams(doc))]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        prob = 2.0**-16
        for length, counts in enumerate(counts_by_order, 1):
            n1, n2 = (1 + list(counts.values()).count(n) for n in (1, 2))
            discount, suffix = n1 / (n1 + 2 * n2), ngram[-length:]
            if context_counts := [
                count for key, count in counts.items() if key[:-1] == suffix[:-1]
            ]:
                backoff_mass = discount * len(context_counts) * prob
                prob = (max(counts[suffix] - discount, 0) + backoff_mass) / sum(
                    context_counts
                )
        return prob

    return -sum(math.log2(probability(ngram)) for ngram in ngrams(text)) / len(
        ngrams(text)
    )


@pytest.mark.parametrize("order", [2, 4])
def test_cross_entropy_matches_reference_kneser_ney(spark, order):
    train_texts = [generate_text(n, 6) for n in range(12)]
    texts = [generate_text("new", 8), "x", generate_text("other", 5, "bb")]
    model = fit(spark, [(text, "aa") for text in train_texts], order=order)
    (actual,), _ = model.cross_entropies(pa.array(texts))
    assert actual == pytest.approx(
        [entropy_by_brute_force(train_texts, text, order) for text in texts]
    )


def random_ideographs(seed, length):
    # Synthetic test data: random characters from a 5,000-character alphabet.
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x4E00 + 5000), k=length))
    )


def test_ngram_counts_do_not_collide_for_large_alphabet(spark):
    train_texts = [random_ideographs(0, 60_000)]
    texts = [random_ideographs(1, 30), train_texts[0][:30], generate_text(2, 5)]
    model = fit(spark, [(text, "zz") for text in train_texts])
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    )
    expected = [entropy_by_brute_force(train_texts, text, 4) for text in texts]
    assert [actual[n].cross_entropy for n in range(len(texts))] == pytest.approx(
        expected
    )


def test_results_are_independent_of_block_size(spark, identifier, monkeypatch):
    rows = [
        (n % 5 or None, generate_text(n, 50, ("aa", "bb", "cc")[n % 3]) * 1000)
        for n in range(15)
    ]
    docs = make_documents_df(spark, rows + rows[:2]).coalesce(1)
    single_block_result = Counter(identify_languages(docs, identifier).collect())
    monkeypatch.setattr(language_id, "_BLOCK_COUNTS", 1)
    assert (
        Counter(identify_languages(docs, identifier).collect()) == single_block_result
    )
    assert single_block_result.total() == 17


@pytest.fixture
def stored_ids(monkeypatch):
    """Record the ids of documents materialized to scratch storage before a shuffle."""
    ids, materialize = [], language_id.materialize

    def materialize_spy(df):
        stored_df = materialize(df)
        if "chunk" in stored_df.columns:
            for (ipc_bytes,) in stored_df.select("chunk").dropna().collect():
                ids.extend(
                    pa.ipc.open_stream(ipc_bytes).read_all()["doc_id"].to_pylist()
                )
        return stored_df

    monkeypatch.setattr(language_id, "materialize", materialize_spy)
    return ids


def test_broadcast_model_materializes_no_texts(spark, identifier, stored_ids):
    docs = make_documents_df(
        spark, enumerate(generate_text(1, 40, lang) for lang in ("aa", "bb", "cc"))
    )
    assert len(identify_languages(docs, identifier).collect()) == 3
    assert stored_ids == []


def test_large_model_shuffles_only_texts_with_rare_ngrams(spark, monkeypatch, request):
    common = "the same few words"
    rare = random_ideographs(0, 2000)
    model = fit(spark, [(f"{common} " * 50, "aa"), (rare, "zz")], order=2)
    docs = make_documents_df(
        spark,
        enumerate([common, rare[:50], None, f"{common} {random_ideographs(1, 9)}"]),
    )
    broadcast_result = sorted(identify_languages(docs, model).collect())

    stored_ids = request.getfixturevalue("stored_ids")
    monkeypatch.setattr(language_id, "_BLOCK_COUNTS", 400)
    assert sorted(identify_languages(docs, model).collect()) == broadcast_result
    assert sorted(stored_ids) == [1, 3]


def test_classifies_unseen_texts_ignoring_case_and_non_letters(spark, identifier):
    texts = [generate_text(("new", n), 40, ("aa", "bb")[n % 2]) for n in range(200)]
    texts += [texts[0].upper().replace(" ", " | 7 ")]
    actual = collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), identifier)
    )
    assert all(row.language == ("aa", "bb")[n % 2] for n, row in actual.items())
    assert sum(row.rejected for row in actual.values()) <= 6
    assert actual[200].cross_entropy == actual[0].cross_entropy


def test_rejection_rate_is_calibrated(spark, identifier):
    docs = make_documents_df(
        spark, [(n, generate_text(("new", n), 40)) for n in range(1000)]
    )
    assert (
        130 < identify_languages(docs, identifier, 0.2).filter("rejected").count() < 270
    )


def test_unknown_language_is_rejected(spark, identifier):
    actual = identify_languages(
        make_documents_df(spark, [(1, generate_text(1, 40, "cc"))]), identifier
    ).first()
    assert actual.rejected and actual.score < 1
    assert list(identifier.models) == ["aa", "bb"]


def test_language_is_undetermined_iff_text_has_no_letters(spark, identifier):
    texts = [*EDGE_CASE_TEXTS, "\u0301"]
    for n, row in collect_by_id(
        identify_languages(make_documents_df(spark, enumerate(texts)), identifier)
    ).items():
        if any(map(str.isalpha, texts[n] or "")):
            assert row.language in identifier.models and 0 < row.score <= 1
        else:
            assert row[1:] == ("und", None, 0, True)


def test_language_is_undetermined_without_training_data(spark):
    actual = identify_languages(
        make_documents_df(spark, [(1, "word")]), fit(spark, [("word", None)])
    )
    assert actual.first()[1:] == ("und", None, 0, True)
