"""Compare approximate queries that have no reference SQL against exact brute-force results."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, when

from tests.comparison import to_row_tuples, sample_dir, select
from wirelake.reports import estimates, queries


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.1")


def test_daily_and_weekly_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = select(
        data_dir,
        """SELECT day, count(*) FILTER (extracted_date = day),
            count(DISTINCT uuid) FILTER (extracted_date = day),
            count(DISTINCT source) FILTER (extracted_date = day),
            count(DISTINCT uuid), count(DISTINCT source)
        FROM (SELECT DISTINCT extracted_date AS day FROM archived)
        JOIN archived ON extracted_date BETWEEN day - 6 AND day
        GROUP BY day""",
    )
    estimated = to_row_tuples(queries.approx_daily_distincts(spark, data_dir))
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_lag_quantiles_are_within_rank_tolerance(spark, data_dir):
    edition_lags = select(
        data_dir,
        """SELECT query_locale, query_language,
            list_sort(list(floor(epoch(extracted_at)) - floor(epoch(published_ts))))
        FROM stories WHERE published_ts IS NOT NULL GROUP BY ALL""",
    )
    estimated = to_row_tuples(queries.approx_lag_quantiles(spark, data_dir))
    for actual, (*edition, lags) in zip(
        sorted(estimated), sorted(edition_lags), strict=True
    ):
        assert actual[:3] == (*edition, len(lags))
        tolerance = 0.01 * len(lags) + 1
        for lag, quantile in zip(actual[3:], (0.5, 0.9, 0.99), strict=True):
            first_rank = bisect_left(lags, lag) + 1
            last_rank = bisect_right(lags, lag)
            assert first_rank <= last_rank
            assert (
                first_rank - tolerance <= quantile * len(lags) <= last_rank + tolerance
            )


def assert_heavy_domains(
    actual: list[tuple], exact_counts: dict[str, int], total: int
) -> None:
    assert {
        domain for domain, count in exact_counts.items() if count >= 0.01 * total
    } <= {domain for domain, _, _ in actual}
    for domain, estimate, total_rows in actual:
        assert total_rows == total
        assert exact_counts[domain] >= 0.005 * total
        assert abs(estimate - exact_counts[domain]) <= 0.005 * total


def test_finds_heavy_hitter_domains(spark, data_dir):
    sql = "SELECT source_domain, count(*) FROM archived WHERE source_domain <> '' GROUP BY 1"
    exact_counts = dict(select(data_dir, sql))
    actual = to_row_tuples(queries.approx_heavy_domains(spark, data_dir))
    assert_heavy_domains(actual, exact_counts, sum(exact_counts.values()))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    domain = (
        when(bucket < 333, "third")
        .when(bucket < 343, "just-in")
        .when(bucket < 347, "just-out")
        .otherwise(col("id").cast("string"))
    )
    urls_df = spark.range(300_000, numPartitions=16).select(
        concat(lit("//"), domain).alias("url")
    )
    exact_counts = {"third": 99_900, "just-in": 3_000, "just-out": 1_200}
    assert_heavy_domains(
        to_row_tuples(estimates.heavy_hitter_domains(urls_df)), exact_counts, 300_000
    )


def test_influence_matches_pagerank_of_copied_headline_graph(spark, data_dir):
    stories = select(
        data_dir,
        """SELECT extracted_at, response_id, position, source, coalesce(title, '')
        FROM stories WHERE source IS NOT NULL""",
    )
    source_index = {
        source: n for n, source in enumerate({story[3] for story in stories})
    }
    weights = np.zeros((len(source_index), len(source_index)))
    first_source_by_title = {}
    for *_, source, title in sorted(stories):
        if (
            title.strip(" ")
            and first_source_by_title.setdefault(title, source) != source
        ):
            weights[
                source_index[source], source_index[first_source_by_title[title]]
            ] += 1
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    teleport = np.full(len(source_index), 0.15 / len(source_index))
    expected_influence = np.linalg.solve(
        np.eye(len(source_index)) - 0.85 * transition_matrix.T, teleport
    )

    actual = queries.source_influence_rank(spark, data_dir).collect()
    actual.sort(key=lambda row: source_index[row.source])
    assert [row.times_copied for row in actual] == weights.sum(axis=0).tolist()
    assert [row.influence for row in actual] == pytest.approx(
        expected_influence, rel=1e-7
    )
