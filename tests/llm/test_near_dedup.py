from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import configured, get_executed_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    generate_text,
    split_words,
)
from wirelake.lake.scratch import materialize
from wirelake.llm import near_dedup
from wirelake.llm.arrays import lengths_to_offsets, mix64
from wirelake.llm.bag_minhash import Bags, compute_signatures
from wirelake.llm.corpus import row_key, sanitized_text
from wirelake.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    find_near_duplicates,
)


def bag_of(text):
    words = split_words(text)
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def clusters_by_brute_force(texts):
    bags, cluster_ids = list(map(bag_of, texts)), list(range(len(texts)))
    occurrences = [
        {(shingle, n) for shingle in bag for n in range(bag[shingle])} for bag in bags
    ]
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(occurrences[i] & occurrences[j])
        if 5 * overlap >= 4 * (len(occurrences[i]) + len(occurrences[j]) - overlap):
            ids_to_merge = (cluster_ids[i], cluster_ids[j])
            cluster_ids = [
                min(ids_to_merge) if cluster in ids_to_merge else cluster
                for cluster in cluster_ids
            ]
    return [
        (n, cluster, cluster_ids.count(cluster), n == cluster)
        for n, cluster in enumerate(cluster_ids)
    ]


def collect_clusters(spark, texts, **settings):
    clusters_df = find_near_duplicates(
        make_documents_df(spark, enumerate(texts)), NearDedupSettings(**settings)
    )
    return sorted(map(tuple, clusters_df.collect()))


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ([1] * 40, [1] * 30),
        ([3], [7]),
        ([1, 5, 1000, 37], [2, 5, 611, 90]),
        ([10**6, 9], [600_000]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    shingles = mix64(np.array([*range(len(one)), *range(len(other))], np.uint64) + 1)
    bags = Bags(
        shingles,
        np.array(one + other),
        lengths_to_offsets(np.array([len(one), len(other)])),
    )
    left_signature, right_signature = compute_signatures(bags, 20_000)
    overlap = sum(map(min, one, other))
    similarity = overlap / (sum(one + other) - overlap)
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [generate_text(n, n) + " again and" * (n % 40) for n in range(150)]
    batch_signatures = compute_signatures(Bags.of(pa.array(texts), 5), 64)
    single_signatures = [
        compute_signatures(Bags.of(pa.array([text]), 5), 64)[0] for text in texts
    ]
    assert np.array_equal(batch_signatures, single_signatures)


@pytest.mark.parametrize("loads", [{}, {"cell_load": 1500, "block_load": 3000}])
def test_clusters_match_brute_force_regardless_of_load_settings(spark, loads):
    chain = [generate_text("chain")]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    borderline = [
        replace_random_words(generate_text(n % 3), n, 1 + n % 4) for n in range(150)
    ]
    texts_with_quote = [
        f"{generate_text('quote', 60)} {generate_text(n, 3 + n % 20)}"
        for n in range(80)
    ]
    borderline += [text.rsplit(" ", 2 * n)[0] for n, text in enumerate(borderline[:14])]
    texts = [
        *borderline,
        *chain[::2],
        *texts_with_quote,
        *chain[1::2],
        *EDGE_CASE_TEXTS,
        *borderline[:20],
    ]
    assert collect_clusters(spark, texts, **loads) == clusters_by_brute_force(texts)


def test_blocking_alone_matches_brute_force(spark, monkeypatch):
    original_likely_cells = near_dedup._likely_cells
    monkeypatch.setattr(
        near_dedup, "_likely_cells", lambda *args: original_likely_cells(*args).limit(0)
    )
    variants = [
        replace_random_words(generate_text(n % 8), n, n % 5) for n in range(160)
    ]
    texts = [text.rsplit(" ", n % 7 * 3)[0] for n, text in enumerate(variants)]
    assert collect_clusters(spark, texts, block_load=2000) == clusters_by_brute_force(
        texts
    )


def test_threshold_is_inclusive_and_repeated_shingles_are_counted(spark):
    def make_numbered_words(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    texts = [
        make_numbered_words("a", 104),
        make_numbered_words("a", 84),
        make_numbered_words("b", 104),
        make_numbered_words("b", 83),
    ]
    texts += ["x y z " * 100, "x y z " * 85, "x y z " * 60]
    assert [row[1] for row in collect_clusters(spark, texts)] == [0, 0, 2, 3, 4, 4, 6]


def test_large_cluster_and_common_quote_need_no_block_verification(spark, monkeypatch):
    verified_counts = []
    original_verify = near_dedup._verify

    def verify_spy(cells_df, *args):
        verified_counts.append(cells_df.count())
        return original_verify(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    near_duplicates = [
        replace_random_words(generate_text("original", 200), n, 1) for n in range(1500)
    ]
    texts_with_quote = [
        f"{generate_text('quote', 70)} {generate_text(n, 25, 'bb')}"
        for n in range(1500)
    ]
    cluster_ids = [
        row[1] for row in collect_clusters(spark, near_duplicates + texts_with_quote)
    ]
    assert cluster_ids == [0] * 1500 + [*range(1500, 3000)]
    assert verified_counts[0] <= 2 * 3000 and sum(verified_counts[1:]) == 0


def test_texts_are_shuffled_once_when_candidates_cannot_be_broadcast(spark):
    docs_df = materialize(
        make_documents_df(spark, [(n % 40, generate_text(n % 40)) for n in range(60)])
    )
    candidates_df = materialize(
        docs_df.filter("doc_id < 30").select(row_key(), "doc_id").distinct()
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        texts = near_dedup._with_texts(
            candidates_df, docs_df.select(row_key(), sanitized_text())
        )
        num_join_sides = 2
        assert (
            get_executed_plan(texts).count("Exchange hashpartitioning(key")
            == num_join_sides
        )
    assert sorted(texts.select("doc_id", "text").collect()) == [
        (n, generate_text(n)) for n in range(30)
    ]


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1)
    duplicate_rows = [
        (4, text),
        (4, text),
        (9, replace_random_words(text, 1, 1)),
        (None, replace_random_words(text, 2, 1)),
    ]
    distinct_rows = [(9, generate_text(2)), (None, generate_text(3)), (5, None)]
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, [*duplicate_rows, *distinct_rows, (6, " ")])
    ).collect()
    assert Counter(map(tuple, deduplicated_rows)) == Counter(
        [duplicate_rows[0], *distinct_rows]
    )
