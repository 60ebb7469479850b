import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df
from wirelake.lake.scratch import materialize
from wirelake.llm import exact_dedup
from wirelake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates

COMMON_PREFIX = "these texts differ only after their first bytes "
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, "a b", "a\t\r\n b", " a b", "A b", "a\u00a0b"]),
    *[(1000 + n, "a third of" + " " * (n % 3 + 1) + "all rows") for n in range(300)],
    *[(2000 + n, f"{COMMON_PREFIX}{n % 170}") for n in range(500)],
    *[(-1, "repeated")] * 3,
    (-1, "same id"),
    (None, "a b"),
    (None, "only without an id"),
]


def dedup_by_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for index, doc_id in enumerate(ids)
    )


@pytest.fixture
def in_small_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


def test_groups_spanning_batches_and_partitions_match_brute_force(in_small_batches):
    actual = find_exact_duplicates(make_documents_df(in_small_batches, ROWS)).collect()
    assert Counter(map(tuple, actual)) == dedup_by_brute_force(ROWS)


def test_skewed_group_is_sorted_across_multiple_partitions(
    in_small_batches, monkeypatch
):
    partition_counts = []

    def materialize_spy(df):
        partition_counts.append(df.select(spark_partition_id()).distinct().count())
        return materialize(df)

    monkeypatch.setattr(exact_dedup, "materialize", materialize_spy)
    actual = find_exact_duplicates(
        make_documents_df(in_small_batches, [(n, "same") for n in range(800)])
    )
    assert actual.select("keep_id", "group_size").distinct().collect() == [(0, 800)]
    assert partition_counts[0] >= 8


def test_hash_collisions_do_not_affect_results(in_small_batches, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_content_hash", lambda: xxhash64("content") % 2)
    actual = find_exact_duplicates(make_documents_df(in_small_batches, ROWS)).collect()
    assert Counter(map(tuple, actual)) == dedup_by_brute_force(ROWS)


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    rows = [
        (3, "a b"),
        (2, "a  b"),
        (5, None),
        (6, ""),
        (7, "x"),
        (7, "x"),
        (7, "y"),
        (None, "z"),
    ]
    deduplicated = drop_exact_duplicates(make_documents_df(spark, rows)).collect()
    assert Counter(map(tuple, deduplicated)) == Counter([rows[1], rows[2], *rows[5:]])
