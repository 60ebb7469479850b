from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.builders import (
    read_audit_trail,
    configured,
    list_data_files,
    make_deliveries_df,
    with_failing_title,
    make_story,
)
from tests.comparison import assert_same_rows
from wirelake.errors import SchemaError, TableStateError, VerificationError
from wirelake.lake import AppendTable, Lake, Table, VersionedTable
from wirelake.lake.scratch import materialize, materialized_briefly, get_checkpoint_dir
from wirelake.operators.enrich import with_publication_day

PARTITION_COLUMNS = ["published_date"]


@pytest.fixture
def dated(spark):
    """Return a factory that builds a stories DataFrame from uuid=day arguments (days in March)."""

    def build(**day_by_uuid):
        df = make_deliveries_df(
            spark, *[make_story(uuid, day=day) for uuid, day in day_by_uuid.items()]
        )
        return with_publication_day(df).select("uuid", "published_date", "title")

    return build


def collect_uuids(df) -> str:
    return "".join(sorted(row.uuid for row in df.collect()))


@pytest.mark.parametrize("kind", [Table, AppendTable])
def test_overwrite_replaces_all_partitions_unless_input_is_empty(
    spark, lake, dated, kind
):
    table = kind(lake, "bronze/stories", PARTITION_COLUMNS)
    with configured(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        row_counts = [
            table.overwrite(df) for df in (dated(a=1, b=2), dated(c=2), dated())
        ]
    assert row_counts == [2, 1, 0]
    assert collect_uuids(table.read()) == "c"
    assert len(list_data_files(table.location)) == 1
    assert read_audit_trail(lake) == [
        ("stories", "overwrite", 2),
        ("stories", "overwrite", 1),
    ]


def test_overwrite_days_preserves_other_partitions(lake, dated):
    table = Table(lake, "silver/stories", PARTITION_COLUMNS)
    table.overwrite(dated(a=1, b=2, c=3, d=None))
    first_day_files = {
        name for name in list_data_files(table.location) if "2025-03-01" in name
    }

    table.overwrite_days(dated(x=1, y=2), [date(2025, 3, 2), date(2025, 3, 3), None])

    assert collect_uuids(table.read()) == "ay"
    assert collect_uuids(lake.spark.read.parquet(table.location)) == "ay"
    assert first_day_files <= list_data_files(table.location)
    assert len([path for path in Path(table.location).iterdir() if path.is_dir()]) == 2


def test_partition_from_previous_run_is_emptied_but_not_deleted(lake, dated):
    Table(lake, "silver/stories", PARTITION_COLUMNS).overwrite(dated(a=1, b=2))
    table = Table(lake.next_run(), "silver/stories", PARTITION_COLUMNS)
    table.overwrite_days(dated(), [date(2025, 3, 2)])
    assert collect_uuids(lake.spark.read.parquet(table.location)) == "a"
    assert Path(table.location, "published_date=2025-03-02").exists()


@pytest.mark.parametrize("kind", [Table, AppendTable])
def test_failed_overwrite_leaves_existing_rows_readable(lake, dated, kind):
    table = kind(lake, "silver/stories", PARTITION_COLUMNS)
    table.overwrite(dated(a=1))
    with pytest.raises(Exception, match="planned failure"):
        table.overwrite(with_failing_title(dated(b=1, c=2), "c"))
    assert collect_uuids(kind(lake.next_run(), table.path).read()) == "a"
    table.overwrite(dated(b=1))
    assert collect_uuids(table.read()) == "b"
    assert len(read_audit_trail(lake)) == 2


def test_reading_partially_written_table_raises(lake, dated, monkeypatch):
    table = Table(lake, "silver/stories", PARTITION_COLUMNS)
    table.overwrite(dated(a=1))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "_save", None)
        table.overwrite(dated(b=1))
    with pytest.raises(TableStateError, match="half-written"):
        Table(lake.next_run(), table.path).read()


def test_overwrite_resets_schema_and_reports_superseded_folders(spark, lake):
    AppendTable(lake, "bronze/stories").append(
        spark.sql("SELECT 1 AS size, 1 AS old"), "monday"
    )
    table = AppendTable(lake.next_run(), "bronze/stories")
    table.overwrite(spark.sql("SELECT 'big' AS size"))
    assert_same_rows(table.read(), [("big",)])
    table.append(spark.sql("SELECT 2 AS new"), "monday")
    assert_same_rows(table.read(), [("big", None), (None, 2)])
    (superseded_folder,) = table.superseded_folders()
    assert superseded_folder.endswith("00000001-monday") and list_data_files(
        superseded_folder
    )


def test_truncated_metadata_falls_back_to_backup(lake, dated):
    Table(lake, "gold/counts").overwrite(dated(a=1))
    lake.files.write_text(f"{lake.root}/gold/_counts.json", '{"schema": ')
    assert collect_uuids(Table(lake, "gold/counts").read()) == "a"


def test_rewrite_that_changes_rows_is_not_committed(lake, dated):
    table = AppendTable(lake, "bronze/stories", PARTITION_COLUMNS)
    table.append(dated(a=1, b=1))
    with pytest.raises(VerificationError):
        table.rewrite_days([date(2025, 3, 1)], lambda df: df.replace("a", "c"))
    assert collect_uuids(table.read()) == "ab"


def test_failed_partitions_must_be_rewritten_before_others(lake, dated):
    table = Table(lake, "silver/stories", PARTITION_COLUMNS)
    table.overwrite(dated(a=1, b=2))
    with pytest.raises(Exception, match="planned failure"):
        table.overwrite_days(with_failing_title(dated(c=2), "c"), [date(2025, 3, 2)])
    with pytest.raises(TableStateError, match="outside the days"):
        table.overwrite_days(dated(d=1), [date(2025, 3, 1)])
    table.overwrite_days(dated(c=2), [date(2025, 3, 2)])
    assert collect_uuids(table.read()) == "ac"


def test_task_retry_does_not_duplicate_or_double_count_rows(spark, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned failure")

    df = spark.range(1000, numPartitions=2)
    table = AppendTable(lake, "bronze/numbers")
    assert (
        table.append(df.mapInArrow(fail_on_first_attempt, df.schema), probe=df) == 1000
    )
    assert_same_rows(table.read(), [(number,) for number in range(1000)])


def test_overwrite_rejects_unmanaged_folder(lake, dated):
    unmanaged_file = Path(lake.root, "gold", "mine", "notes.txt")
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep me")
    with pytest.raises(TableStateError, match="did not write"):
        Table(lake, "gold/mine").overwrite(dated(a=1))
    assert unmanaged_file.read_text() == "keep me"


@pytest.mark.parametrize("path", ["", "/etc", "../beside", "gold/..", "gold/*"])
def test_table_path_must_be_inside_lake_root(lake, path):
    with pytest.raises(ValueError, match="inside the lake"):
        Table(lake, path)


def test_append_is_idempotent_only_for_named_batches(lake, dated, caplog):
    table = AppendTable(lake, "bronze/stories", PARTITION_COLUMNS)
    for _ in range(2):
        table.append(dated(a=1, b=None), "monday")
        table.append(dated(c=1))
        table.append(dated())
    assert collect_uuids(table.read()) == "abcc"
    assert collect_uuids(table.read(before=table.batches()[-1])) == "abc"
    assert [row_count for _, _, row_count in read_audit_trail(lake)] == [2, 1, 1]
    assert "holds batch monday already" in caplog.text


def test_uncommitted_batch_is_invisible_and_can_be_retried(lake, dated):
    table = AppendTable(lake, "bronze/stories", PARTITION_COLUMNS)
    table.append(dated(a=1), "monday")
    table.append(dated(b=1, c=2), "tuesday")
    next(Path(table.location).glob("*tuesday/_receipt.json")).unlink()

    table = AppendTable(lake.next_run(), "bronze/stories", PARTITION_COLUMNS)
    assert collect_uuids(table.read()) == "a"
    table.append(dated(b=1, c=2), "tuesday")
    assert (
        collect_uuids(table.read())
        == collect_uuids(lake.spark.read.parquet(table.location))
        == "abc"
    )


def test_open_table_sees_writes_from_later_runs(lake, dated):
    reader = AppendTable(lake, "bronze/stories", PARTITION_COLUMNS)
    for initial, appended in (({"a": 1}, {"b": 2}), ({"c": 1}, {"d": 3})):
        writer = AppendTable(lake.next_run(), reader.path, PARTITION_COLUMNS)
        writer.overwrite(dated(**initial))
        writer.append(dated(**appended), "monday")
        assert collect_uuids(
            reader.read(days=reader.days_from(date(2025, 3, 2)))
        ) == "".join(appended)


def test_batch_retry_restores_missing_audit_record(lake, dated):
    AppendTable(lake, "bronze/stories").append(dated(a=1), "monday")
    next(Path(lake.root, "logs").glob("stories_*.json")).unlink()
    AppendTable(lake.next_run(), "bronze/stories").append(dated(a=1), "monday")
    assert_same_rows(
        lake.audit.read().select("run_id", "row_count"), [(lake.audit.run_id, 1)]
    )


def test_append_evolves_schema_without_rewriting_rows(spark, lake):
    table = AppendTable(lake, "bronze/stories")
    table.append(
        spark.sql("SELECT 'a' AS uuid, 1 AS old, named_struct('x', 1) AS rights")
    )
    files_before = list_data_files(table.location)
    table.append(
        spark.sql("SELECT named_struct('y', 2) AS rights, 'b' AS UUID, 2 AS `n.ew`")
    )
    reloaded_df = AppendTable(lake.next_run(), table.path).read()
    assert reloaded_df.columns == ["uuid", "old", "rights", "n.ew"]
    assert_same_rows(
        reloaded_df, [("a", 1, (1, None), None), ("b", None, (None, 2), 2)]
    )
    assert files_before < list_data_files(table.location)


@pytest.mark.parametrize("changed", ["'1' AS size", "array(1) AS tags"])
def test_column_type_change_is_rejected_before_writing(spark, lake, changed):
    table = AppendTable(lake, "bronze/stories")
    table.append(spark.sql("SELECT 1 AS size, array('a') AS tags"))
    files_before = list_data_files(table.location)
    with pytest.raises(SchemaError, match="is stored as"):
        table.append(spark.sql(f"SELECT {changed}"))
    assert list_data_files(table.location) == files_before


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_partition_values_keep_their_type_in_any_format(spark, tmp_path, file_format):
    lake = Lake(spark, str(tmp_path / "a lake=1"), file_format=file_format)
    table = AppendTable(lake, "bronze/agents", ["code"])
    table.append(spark.sql("SELECT '007' AS code, 1 AS n"))
    assert_same_rows(table.read(), [("007", 1)])
    assert_same_rows(
        lake.audit.read().select("path", "format"), [("bronze/agents", file_format)]
    )


def test_version_supersedes_only_its_partitions(lake, dated):
    table = VersionedTable(lake, "silver/latest", PARTITION_COLUMNS)
    table.publish(dated(a=1, b=2, c=None), "first")
    table.publish(dated(d=2), "second", days=[None])
    table.publish(dated(x=1), "second")
    assert collect_uuids(table.read()) == "ad"
    assert collect_uuids(table.read(before="second")) == "abc"
    assert [
        ("first" in folder, "03-01" in folder) for folder in table.superseded_folders()
    ] == [
        (True, False),
        (True, False),
    ]


def test_failed_publish_leaves_previous_version_readable(lake, dated):
    table = VersionedTable(lake, "silver/latest")
    table.publish(dated(a=1), "first")
    with pytest.raises(Exception, match="planned failure"):
        table.publish(with_failing_title(dated(b=1, c=1), "c"), "second")
    assert collect_uuids(table.read()) == "a"
    table.publish(dated(d=1), "third")
    table.publish(dated(e=1), "second")
    assert collect_uuids(table.read()) == "e"


def test_materialized_data_is_stored_in_checkpoint_dir(spark, dated):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in path for path in materialize(dated(a=1)).inputFiles())
    with materialized_briefly(spark, dated(a=1)) as materialized_df:
        files = [
            Path(path.removeprefix("file://")) for path in materialized_df.inputFiles()
        ]
        assert all(checkpoint_dir in str(path) and path.exists() for path in files)
    assert not any(path.exists() for path in files)
