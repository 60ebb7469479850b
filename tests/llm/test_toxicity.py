"""Tests for toxicity scoring. All insults, plain or obfuscated, are synthetic test data."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from wirelake.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)


def count_toxic_terms(spark, texts, lexicon=DEFAULT_LEXICON):
    results = collect_by_id(
        score_toxicity(make_documents_df(spark, enumerate(texts)), lexicon)
    )
    return [results[doc_id].n_terms for doc_id in range(len(texts))]


def test_detects_obfuscated_terms(spark):
    texts = ["IDIOT!!", "1d10t", "іdіоt", "ｉｄｉｏｔ", "id\u200biot", "id!ot$$$"]
    texts += [
        "a$$hole",
        "1oser",
        "l0s3r.",
        "go  to\nhell",
        "i\u0336d\u0336iot",
        "idiots",
    ]
    assert count_toxic_terms(spark, texts) == [1] * len(texts)


def test_substrings_and_edge_case_texts_are_not_matched(spark):
    texts = ["an oxymoron comes closer", "scumble", "go to", "hell", *EDGE_CASE_TEXTS]
    assert not any(count_toxic_terms(spark, texts))
    assert not any(count_toxic_terms(spark, ["idiot"], Lexicon({})))


def test_allowlisted_phrase_suppresses_only_matches_inside_it(spark):
    texts = ["Pond scum", "scum, like pond scum", "idiot-proof", "pond scum idiot"]
    assert count_toxic_terms(spark, texts) == [0, 1, 0, 1]


def test_score_uses_weight_per_word_without_double_counting(spark):
    lexicon = Lexicon({"bad*": 0.5, "badly": 2}, toxic_density=0.01, extra_words=10)
    texts = ["badly badder " + "fine " * 238, "fine " * 50_000 + "badly", None]
    results = collect_by_id(
        score_toxicity(make_documents_df(spark, enumerate(texts)), lexicon)
    )
    assert [results[n].score for n in range(3)] == pytest.approx(
        [0.5, 0.004, 0], abs=1e-4
    )


def test_terms_and_stems_are_learned_from_labels(spark):
    def make_text(doc_id):
        suffixes = random.Random(doc_id).choices(
            ["a", "o", "ix", f"u{'n' * (doc_id // 300)}"], k=3
        )
        toxic_text = "".join(f" grumb{suffix} zod" for suffix in suffixes) * (
            doc_id % 8 == 0
        )
        return f"{generate_text(doc_id)} scum{toxic_text}"

    docs_df = make_documents_df(spark, [(n, make_text(n)) for n in range(400)])
    labels = [(n, int(n % 8 == 0)) for n in range(300)] + [(301, None), (None, 1)]
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert {"zod", "grumb*", "idiot*"} <= set(lexicon.terms)
    assert "scum" not in lexicon.terms
    assert set(collect_by_id(drop_toxic(docs_df, lexicon))) == {
        n for n in range(400) if n % 8
    }


def test_benign_words_in_duplicated_toxic_text_are_not_learned(spark):
    duplicated_text = f"{generate_text('copied')} quixotic {generate_text('on')} idiot"
    docs_df = make_documents_df(
        spark, [(n, generate_text(n) if n % 8 else duplicated_text) for n in range(400)]
    )
    lexicon = learn_lexicon(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id % 8 = 0) AS toxic")
    )
    assert count_toxic_terms(spark, ["quixotic", duplicated_text], lexicon) == [0, 1]


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0)]])
def test_empty_or_single_class_labels_return_default_lexicon(spark, labels):
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    assert (
        learn_lexicon(make_documents_df(spark, [(1, "text")]), labels)
        == DEFAULT_LEXICON
    )
