from collections import Counter

import pytest
from pyspark.sql.functions import lit

from wirelake.llm.curriculum import (
    mix_sources,
    schedules_by_name,
    schedules_round_robin,
    to_training_order,
)


def make_corpus_df(spark, docs_per_source, num_words=10):
    sources = [
        source for source, count in docs_per_source.items() for _ in range(count)
    ]
    rows = [(doc_id, "w " * num_words, source) for doc_id, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    # Sorted by code point, nulls last, the weights are Z 1, a 2, é 3 and null 1. Source a starts
    # below its cap and exceeds it only after receiving its share of the excess from é.
    docs = make_corpus_df(spark, {"Z": 110, "a": 20, "é": 2, None: 68})
    rows = mix_sources(docs, schedules_round_robin([1], [1, 3], [3])).collect()
    targets = {"Z": 670, "a": 600, "é": 60, None: 670}
    assert {row.row.source: row.target for row in rows} == pytest.approx(targets)
    sample_counts = Counter(row.row.source for row in rows if row.epoch is not None)
    assert {source: 10 * count for source, count in sample_counts.items()} == targets
    assert max(row.uses for row in rows) == 3


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedules = {"flat": [1], "rising": [0, 2], "late": [0, 0, 0, 6]}
    docs = make_corpus_df(spark, dict.fromkeys([*schedules, "unlisted"], 30))
    rows = mix_sources(docs, schedules_by_name(schedules), lanes=4).collect()
    sampled = [row for row in rows if row.epoch is not None]
    assert rows[: len(sampled)] == sorted(sampled, key=lambda row: row.position)
    assert {row.row.source for row in rows[len(sampled) :]} == {"unlisted"}

    quantiles = [(n + 0.5) / 40 for n in range(40)]
    inverses = {
        "flat": lambda q: q,
        "rising": lambda q: q**0.5,
        "late": lambda q: (2 + q**0.5) / 3,
    }
    for source, inverse in inverses.items():
        source_rows = [row for row in sampled if row.row.source == source]
        assert [row.position for row in source_rows] == pytest.approx(
            list(map(inverse, quantiles))
        )
        assert [row.epoch for row in source_rows] == [0] * 30 + [1] * 10


def test_training_order_depends_on_seed_not_partitioning(spark):
    docs = make_corpus_df(spark, {"a": 40, "b": 25})
    scheduler = schedules_round_robin([2, 1], [1, 4])

    def run_mix(df, seed):
        return to_training_order(mix_sources(df, scheduler, seed=seed)).collect()

    assert (
        run_mix(docs.coalesce(1), 0)
        == run_mix(docs.repartition(7), 0)
        != run_mix(docs, 1)
    )


def test_samples_duplicates_separately_and_skips_texts_without_words(spark):
    rows = [(1, "a b", "s")] * 2 + [
        (None, "c d", "s"),
        (2, None, "s"),
        (3, " ", "empty"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mix_sources(
        docs.withColumn("size", lit("own")), schedules_round_robin([1]), budget=2
    )
    actual = Counter(
        (row.doc_id, row["size"]) for row in to_training_order(mix).collect()
    )
    assert actual == {(1, "own"): 4, (None, "own"): 2}


def test_mixing_plan_has_no_python_udfs(spark, capsys):
    mix_sources(make_corpus_df(spark, {"a": 3}), schedules_round_robin([1])).explain()
    plan = capsys.readouterr().out
    assert "rangepartitioning(position" in plan
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_negative_weight_raises(spark):
    with pytest.raises(ValueError, match="negative"):
        schedules_by_name({"a": [1, -1]})
