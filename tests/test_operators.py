from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from statistics import median

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_if, floor, isnotnull

from tests.builders import (
    utc_timestamp,
    make_catalogue_df,
    make_deliveries_df,
    make_story,
)
from tests.comparison import assert_same_rows, to_row_tuples
from wirelake.errors import SchemaError
from wirelake.operators.counts import count_by_source
from wirelake.operators.dedup import keep_first, keep_last
from wirelake.operators.enrich import (
    UNKNOWN_SOURCE,
    EnrichmentRules,
    MatchBy,
    enrich_stories,
)
from wirelake.operators.frames import stringify_columns, fingerprint
from wirelake.operators.graph import connected_components, page_rank
from wirelake.operators.joins import prefilter_by_keys
from wirelake.operators.profile import profile_columns
from wirelake.operators.sequences import (
    exact_median,
    with_preceding_rows,
    with_running_total,
)
from wirelake.operators.snapshots import snapshot_as_of, with_effective_snapshot


def table(spark, names: str, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=names.split())
    )


@pytest.fixture
def four_deliveries(spark):
    return make_deliveries_df(
        spark,
        make_story(
            "a", "example.com", title="Brief", description="About a", source="one"
        ),
        make_story("b", "news.example.org", title="x" * 58, source="two"),
        make_story(
            "b",
            "news.example.org",
            title="Sent again",
            description="About b",
            source="two",
        ),
        make_story(
            "c", "another.com", title="Also brief", description="", source="one"
        ),
    )


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_first_and_keep_last_use_arrival_order_not_row_order(spark, partitions):
    deliveries_df = make_deliveries_df(
        spark,
        make_story(
            "a", title="last", extracted_at=utc_timestamp("2025-03-11"), response_id=0
        ),
        make_story("a", title="middle", response_id=2),
        make_story(None, title="first"),
        make_story("a", title="first"),
        make_story(None, title="last"),
    ).repartition(partitions)
    assert_same_rows(
        keep_first(deliveries_df).select("uuid", "title"),
        [("a", "first"), (None, "first")],
    )
    assert_same_rows(
        keep_last(deliveries_df).select("uuid", "title"),
        [("a", "last"), (None, "last")],
    )


def test_stories_are_deduplicated_before_they_are_cleaned(spark, four_deliveries):
    silver_df = enrich_stories(
        keep_first(four_deliveries), make_catalogue_df(spark, "example.com")
    )
    assert_same_rows(
        silver_df.select(
            "story_source_id", "is_short_title", "description", "source_name"
        ),
        [
            ("one", True, "About a", "example.com"),
            ("two", False, "Sin descripción", None),
            ("one", True, "", None),
        ],
    )


@pytest.mark.parametrize(
    ("domains", "match_by", "expected"),
    [
        (
            ["example.com", "news.example.org"],
            MatchBy.DOMAIN,
            {"example.com": 1, "news.example.org": 1, UNKNOWN_SOURCE: 1},
        ),
        (
            ["example.com", "example.com"],
            MatchBy.DOMAIN,
            {"example.com": 2, UNKNOWN_SOURCE: 2},
        ),
        (["www.example.com", "Another.com"], MatchBy.DOMAIN, {UNKNOWN_SOURCE: 3}),
        (["The One", "The Two"], MatchBy.SOURCE_ID, {"The One": 2, "The Two": 1}),
    ],
)
def test_source_counts_reflect_catalogue_matches(
    spark, four_deliveries, domains, match_by, expected
):
    first_domain, second_domain = domains
    sources = [
        {"source_id": "one", "domain": first_domain},
        {"source_id": "two", "domain": second_domain},
    ]
    rules = EnrichmentRules(match_by=match_by)
    silver_df = enrich_stories(
        keep_first(four_deliveries), make_catalogue_df(spark, *sources), rules
    )
    assert dict(count_by_source(silver_df).collect()) == expected


def test_null_domains_never_match(spark):
    silver_df = enrich_stories(
        make_deliveries_df(spark, {"uuid": "a"}),
        make_catalogue_df(spark, {"source_id": "x"}),
    )
    assert_same_rows(silver_df.select("uuid", "source_id"), [("a", None)])


def test_only_the_required_columns_must_exist(spark, four_deliveries):
    sources_df = make_catalogue_df(spark, "example.com")
    silver_df = enrich_stories(
        four_deliveries.drop("source"), sources_df.drop("categories")
    )
    assert {"story_source_id", "source_categories"}.isdisjoint(silver_df.columns)
    with pytest.raises(SchemaError, match="title, url"):
        enrich_stories(four_deliveries.drop("title", "url"), sources_df)
    with pytest.raises(SchemaError, match="domain"):
        enrich_stories(four_deliveries, sources_df.drop("domain"))


@pytest.mark.parametrize("chunk_width", [1, 4, 25, 1000])
def test_chunked_windows_match_unchunked_results(spark, chunk_width):
    rng = Random(chunk_width)
    sizes = {"hot": 120, "few": 4, None: 9}
    times = {key: sorted(rng.sample(range(200), size)) for key, size in sizes.items()}
    df = table(spark, "key time", [(key, time) for key in times for time in times[key]])
    window_kwargs = {
        "keys": ["key"],
        "order": ["time"],
        "chunk": floor(col("time") / chunk_width),
    }

    preceding_df = with_preceding_rows(df, "earlier", ["time"], 3, **window_kwargs)
    assert_same_rows(
        preceding_df.select("key", "time", "earlier.time"),
        [
            (key, t, ts[max(0, n - 3) : n])
            for key, ts in times.items()
            for n, t in enumerate(ts)
        ],
    )
    assert_same_rows(
        with_running_total(df, "total", col("time"), **window_kwargs).select(
            "key", "time", "total"
        ),
        [
            (key, time, total - time)
            for key, ts in times.items()
            for time, total in zip(ts, accumulate(ts), strict=True)
        ],
    )


def test_exact_median(spark):
    rng = Random(3)
    pool = [-(10**9), -5, 0, 1, 2, 3, 50, 51, 10**10]
    groups = {key: rng.choices(pool, k=rng.randint(1, 12)) for key in range(60)}
    value_counts = [
        (key, *pair) for key in groups for pair in Counter([*groups[key], None]).items()
    ]
    medians_df = exact_median(
        table(spark, "key value frequency", value_counts), ["key"], "value", "middle"
    )
    assert_same_rows(
        medians_df, [(key, float(median(values))) for key, values in groups.items()]
    )


def test_connected_components_match_reference_implementation(spark):
    rng = Random(5)
    chain = rng.sample(range(300), 300)
    memberships = [
        (member, index + offset)
        for index, member in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(member, -1) for member in range(300, 600)]
    memberships += [
        (rng.randrange(600, 900), rng.randrange(400, 700)) for _ in range(400)
    ]
    memberships += [(900, None), (901, None), (901, None)]

    component_by_member = {member: {member} for member, _ in memberships}
    members_by_link = defaultdict(list)
    for member, link in memberships:
        members_by_link[link].append(member)
    del members_by_link[None]
    for members in members_by_link.values():
        merged = set().union(*(component_by_member[member] for member in members))
        component_by_member.update(dict.fromkeys(merged, merged))

    actual_df = connected_components(
        table(spark, "member link", memberships), "member", "link"
    )
    assert_same_rows(
        actual_df,
        [
            (member, min(component), len(component))
            for member, component in component_by_member.items()
        ],
    )


def test_page_rank_with_salted_links_matches_exact_solution(spark):
    # Covers a closed cycle (slowest to converge), a dangling node and an isolated node.
    links = [(0, 1, 1), (1, 0, 2), (2, 0, 1), (2, 3, 3), (4, 2, 1), (4, 3, 1)]
    transition_matrix = np.zeros((6, 6))
    for node, target, weight in links:
        transition_matrix[node, target] = weight
    transition_matrix[[3, 5]] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(6) - 0.85 * transition_matrix.T, np.full(6, 0.15 / 6)
    )

    nodes_df = spark.range(6).toDF("node")
    scores_df = page_rank(
        nodes_df, table(spark, "node target weight", links), links_per_task=1
    )
    assert dict(scores_df.collect()) == pytest.approx(
        dict(enumerate(expected)), abs=1e-9
    )


def test_prefilter_restricts_history_to_batch_keys(spark):
    history_df = make_deliveries_df(
        spark, make_story("a"), make_story("a"), make_story("b"), make_story(None)
    )
    filtered_df = prefilter_by_keys(
        history_df, make_deliveries_df(spark, make_story("a"), make_story(None)), "uuid"
    )
    assert_same_rows(filtered_df.select("uuid"), [("a",), ("a",), (None,)])


@pytest.mark.parametrize(
    ("keys_per_word", "share"), [(5, 0.015), (25, 0.34), (10_000, 1)]
)
def test_saturated_bloom_filter_has_more_false_positives_but_no_false_negatives(
    spark, keys_per_word, share
):
    history_df = spark.range(110_000)
    batch_df = spark.range(10_000)
    filtered_df = prefilter_by_keys(
        history_df, batch_df, "id", max_words=10_000 // keys_per_word
    )
    true_positives, total = filtered_df.agg(
        count_if(col("id") < 10_000), count("*")
    ).first()
    assert true_positives == 10_000
    assert (total - true_positives) / 100_000 == pytest.approx(share, rel=0.15)


def test_no_effective_snapshot_before_first_snapshot(spark):
    snapshots_df = make_catalogue_df(
        spark, {"extracted_at": utc_timestamp("2025-03-10 12:00")}
    )
    assert snapshot_as_of(snapshots_df, utc_timestamp("2025-03-10 11:59")).isEmpty()
    times = ["2025-03-09", "2025-03-10 11:59", "2025-03-10 12:00", "2030-01-01"]
    deliveries_df = make_deliveries_df(
        spark, *[make_story(time, extracted_at=utc_timestamp(time)) for time in times]
    )
    actual_df = with_effective_snapshot(deliveries_df, snapshots_df).select(
        "uuid", isnotnull("snapshot_at")
    )
    assert_same_rows(
        actual_df, list(zip(times, [False, False, True, True], strict=True))
    )


def test_stringify_columns_formats_by_data_type(spark):
    df = spark.sql("""
        SELECT * FROM VALUES
            (1.5D, true, 'x', DATE '2025-03-04', TIMESTAMP '2025-03-04 05:06:07Z',
             TIMESTAMP_NTZ '2025-09-28 03:00:00', map('é', array(1, NULL)), X'0A'),
            (NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL)
        """).withColumnRenamed("col3", "odd.`name")
    times = ("2025-03-04", "2025-03-04 05:06:07.000000", "2025-09-28 03:00:00.000000")
    assert to_row_tuples(stringify_columns(df)) == [
        (1.5, True, "x", *times, '{"é":[1,null]}', "0A"),
        (None, None, "", "", "", "", "", ""),
    ]


def test_profile_compares_values_not_string_representations(spark):
    df = spark.sql("""
        SELECT * FROM VALUES
            (0.0D, 9007199254740992, array('a, b')),
            (-0.0D, 9007199254740993, array('a', 'b')),
            (double('NaN'), NULL, array(NULL)),
            (double('-Infinity'), 10, array('null'))
        AS t(score, id, tags)
        """)
    assert_same_rows(
        profile_columns(df),
        [
            ("score", 4, 0, 3, None, None, float("-inf"), 0.0),
            ("id", 4, 1, 3, None, None, 10.0, 9007199254740992.0),
            ("tags", 4, 0, 4, None, None, None, None),
        ],
    )


def test_fingerprint_detects_content_changes_but_ignores_row_order(spark):
    def hash_rows(*rows):
        return fingerprint(table(spark, "a b", rows))

    assert hash_rows(("x", None), ("y", "z")) == hash_rows(("y", "z"), ("x", None))
    assert hash_rows(("x", None), ("y", "z")) != hash_rows((None, "x"), ("y", "z"))
    assert hash_rows(("x", "x"), ("x", "x")) != hash_rows(("y", "y"), ("y", "y"))
