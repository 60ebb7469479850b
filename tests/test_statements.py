"""Check that each query with a reference SQL statement returns the same results as that SQL."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import (
    assert_matches_statement,
    assert_same_rows,
    sample_dir,
    select,
)
from wirelake.registry import discover_queries
from wirelake.statements import load_query_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(request, spark, awkward_dir, empty_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries' comparisons concurrently on one dataset and yield the futures."""
    data_dirs = {
        "sample": sample_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    selected_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    }
    pool = ThreadPoolExecutor(5)
    yield {
        name: pool.submit(
            assert_matches_statement, spark, QUERIES[name], data_dirs[request.param]
        )
        for name in QUERIES_WITH_SQL
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_compaction_preserves_rows_and_writes_one_file_per_small_partition(
    spark, awkward_dir
):
    stats_df = QUERIES["bronze_compaction"](spark, awkward_dir)
    counts_sql = "count(*), count(DISTINCT uuid), count(DISTINCT extracted_date)"
    expected = select(
        awkward_dir, f"SELECT published_date, {counts_sql}, 1 FROM archived GROUP BY 1"
    )
    assert_same_rows(stats_df.drop("files_before", "bytes_after"), expected)
    assert stats_df.filter("files_before < batch_count OR bytes_after <= 0").isEmpty()
