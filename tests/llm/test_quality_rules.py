import random
import time
from collections import Counter

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    split_words,
)
from wirelake.llm.quality_rules import (
    DEFAULT_RULES,
    METRIC_COLUMNS,
    Rule,
    apply_cascade,
    check_quality,
    estimate_rules,
)


def measures_by_brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(line in lines[:index] for index, line in enumerate(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "é#\n", "\t"], k=length))
        for length in range(150)
    ]
    texts = EDGE_CASE_TEXTS + random_texts
    results = collect_by_id(check_quality(make_documents_df(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        metrics = tuple(
            results[doc_id][name] for name in (*METRIC_COLUMNS, "base_failed")
        )
        assert metrics == measures_by_brute_force(text)
        assert not (results[doc_id].base_failed and results[doc_id].kept)


def test_texts_exactly_at_base_thresholds_are_kept(spark):
    unique_words = [f"word{n}" for n in range(45)]
    word_lists = [
        unique_words[:9],
        unique_words[:10],
        unique_words + unique_words[:5],
        unique_words[:44] + unique_words[:5],
    ]
    results = collect_by_id(
        apply_cascade(
            make_documents_df(spark, enumerate(map(" ".join, word_lists))), []
        )
    )
    assert [results[n].kept for n in range(4)] == [False, True, True, False]


def test_each_rule_rejects_its_target_text_regardless_of_rule_order(spark):
    words = generate_text(1).split()
    texts_by_rule = {
        None: generate_text(1),
        "mean_word_length": " ".join(word * 4 for word in words),
        "symbols_per_word": "## ".join(words),
        "duplicate_lines": "\nhome\n".join(generate_text(n, 20) for n in range(8)),
        "words_with_letters": " ".join(map(str, range(1000, 1100))),
        "upper_case_words": generate_text(1).upper(),
        "top_bigram": " buy now ".join(f"item{n}" for n in range(30)),
        "bullet_lines": "".join(f"• {generate_text(n, 9)}\n" for n in range(9)),
        "ellipsis_lines": "".join(f"{generate_text(n, 9)}...\n" for n in range(9)),
    }
    docs_df = make_documents_df(spark, enumerate(texts_by_rule.values()))
    for rules in (DEFAULT_RULES, DEFAULT_RULES[::-1]):
        results = collect_by_id(apply_cascade(docs_df, rules))
        assert [
            results[doc_id].rejected_by for doc_id in range(len(texts_by_rule))
        ] == list(texts_by_rule)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    slow_rule = Rule("slow", lambda text: time.sleep(0.005) or text.n_words, high=0)
    noop_rule = Rule("idle", lambda text: time.sleep(0.005) or text.n_words)
    quick_rule = Rule("quick", lambda text: text.n_words, high=39)
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 20 + n)) for n in range(40)]
    )
    estimates = estimate_rules(docs_df, [noop_rule, slow_rule, quick_rule])
    assert [estimate.rule.name for estimate in estimates] == ["quick", "slow", "idle"]
    assert estimates[0].rejection_rate == 0.5


def test_cascade_short_circuits_on_first_rejection(spark):
    rules = [Rule("all", lambda text: 1, high=0), Rule("broken", lambda text: 1 / 0)]
    assert (
        apply_cascade(make_documents_df(spark, [(1, generate_text(1))]), rules)
        .first()
        .rejected_by
        == "all"
    )
