"""Test query plan properties that matter only on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from tests.builders import configured, list_data_files, get_executed_plan
from tests.comparison import sample_dir
from wirelake.lake import Table
from wirelake.operators.enrich import attach_sources
from wirelake.operators.joins import skew_lookup_join, many_to_many_join
from wirelake.reports import queries

# Lower the thresholds so that Spark treats the test data as large and skewed.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def with_a_hot_domain(spark):
    domain = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).cast("string")
    with configured(spark, LARGE_SCALE_CONF):
        yield spark.range(300_000, numPartitions=8).withColumn("source_domain", domain)


def test_stories_per_source_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark,
):
    plan = get_executed_plan(queries.stories_per_source(spark, sample_dir("sf0.001")))
    read_schema = re.search(r"ReadSchema: struct<(uuid.*)>", plan)[1]
    assert re.findall(r"(\w+):", read_schema) == [
        "uuid",
        "url",
        "extracted_at",
        "response_id",
        "position",
    ]
    assert re.search(
        r"Exchange hashpartitioning\(uuid.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert "Python" not in plan


def test_large_catalogue_uses_skew_join_instead_of_broadcast(spark, with_a_hot_domain):
    sources = spark.range(500).selectExpr("id AS source_id", "string(id) AS domain")
    plan = get_executed_plan(
        attach_sources(with_a_hot_domain, sources).agg(F.sum("id"))
    )
    assert "skew=true" in plan
    assert "Broadcast" not in plan


def test_lookup_join_splits_hot_key_when_joining_own_aggregate(with_a_hot_domain):
    domain_counts = with_a_hot_domain.groupBy("source_domain").count()
    joined = skew_lookup_join(with_a_hot_domain, domain_counts, "source_domain")
    assert "skew=true" in get_executed_plan(joined.agg(F.sum("id"), F.sum("count")))


def test_many_to_many_join_distributes_hot_key_across_tasks(spark):
    url = when(col("id") < 2000, "hot").otherwise(col("id").cast("string")).alias("url")
    left, right = (
        spark.range(3000).select(url, col("id").alias(name)) for name in "ab"
    )
    pairs = many_to_many_join(left, right, ["url"], rows_per_cell=250)
    rows_per_task = [
        row["count"] for row in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_task) == 2000 * 2000 + 1000
    assert max(rows_per_task) < 0.3 * sum(rows_per_task)


def test_skewed_partition_is_written_by_multiple_tasks(spark, lake):
    table = Table(lake, "bronze/skewed", ["day"])
    day = when(col("id") < 5, col("id")).otherwise(9)
    with configured(spark, LARGE_SCALE_CONF):
        table.overwrite(spark.range(2_000_000, numPartitions=8).withColumn("day", day))
    partition_dirs = [
        name.partition("/")[0] for name in list_data_files(table.location)
    ]
    assert partition_dirs.count("day=9") > 1
    assert partition_dirs.count("day=1") == 1


@pytest.mark.parametrize(
    "query",
    [
        queries.stories_per_source,
        queries.daily_source_counts,
        queries.join_key_agreement,
        queries.coverage_rollup,
        queries.headline_profile_by_source,
        queries.unmatched_domains,
    ],
)
def test_reports_scan_archive_once_without_forcing_broadcast(spark, query):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(query(spark, sample_dir("sf0.001")))
    assert len(set(re.findall(r"FileScan parquet \[uuid#\d+", plan))) == 1
    assert "Broadcast" not in plan
    assert "Cartesian" not in plan


def test_as_of_filter_is_pushed_down_to_file_scan(spark):
    plan = get_executed_plan(queries.stories_as_of(spark, sample_dir("sf0.001")))
    assert "LessThanOrEqual(extracted_at" in plan
