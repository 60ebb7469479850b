"""Base class and helpers shared by all table types.

A sidecar metadata file stores each table's schema, so reads need not open every file and
partition values keep their types. It also records whether an overwrite is in progress.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, xxhash64
from pyspark.sql.types import StructType

from wirelake.errors import TableStateError
from wirelake.lake.audit import WriteRecord
from wirelake.lake.evolution import merge_schemas
from wirelake.operators.frames import empty_frame, select_columns
from wirelake.schemas import BIGINT, columns
from wirelake.session import limit_split_size

if TYPE_CHECKING:
    from wirelake.lake.layout import Lake

SAFE_NAME_PATTERN = r"[A-Za-z0-9][A-Za-z0-9_.-]*"
WHOLE_TABLE = "*"
# Row position columns for Parquet tables: the file path's hash and the row index within that file.
FILE, INDEX = "lake_file", "lake_index"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableMetadata:
    """A table's schema, its partitions with unfinished overwrites, and the inputs it was built from."""

    schema: StructType
    unfinished: Sequence[str] = ()
    built_from: Sequence[str] = ()


class StoredTable:
    """A table directory in the lake, with a metadata file and audited writes that record row counts.

    `codec` sets the Parquet compression codec, unless the session already configures one.
    """

    def __init__(
        self,
        lake: Lake,
        path: str,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> None:
        if not re.fullmatch(f"{SAFE_NAME_PATTERN}(/{SAFE_NAME_PATTERN})*", path):
            raise ValueError(f"{path!r} is not a plain path inside the lake")
        self.lake = lake
        self.path = path
        self.partition_by = tuple(partition_by)
        self._codec = codec if lake.file_format == "parquet" else None
        self.location = f"{lake.root}/{path}"
        parent, _, name = self.location.rpartition("/")
        self._note_path = f"{parent}/_{name}.json"
        self._spare_note_path = f"{self._note_path}.spare"

    def exists(self) -> bool:
        """Return whether the table's metadata file exists. Any write creates it, even an empty one."""
        return self.lake.files.exists(self._note_path)

    def _note(self) -> TableMetadata:
        if not self.exists():
            raise TableStateError(f"{self.path} has not been written")
        try:
            raw_metadata = json.loads(self.lake.files.read_text(self._note_path))
        except json.JSONDecodeError:
            raw_metadata = json.loads(self.lake.files.read_text(self._spare_note_path))
        return TableMetadata(
            **{**raw_metadata, "schema": StructType.fromJson(raw_metadata["schema"])}
        )

    def _keep_note(self, metadata: TableMetadata) -> None:
        """Save the metadata. Updates write a backup first, so a crash leaves one intact copy."""
        content = json.dumps({**vars(metadata), "schema": metadata.schema.jsonValue()})
        if self.exists():
            self.lake.files.write_text(self._spare_note_path, content)
            self.lake.files.write_text(self._note_path, content)
        else:
            self.lake.files.publish_text(self._note_path, content)

    def declare(self, schema: StructType) -> None:
        """Create an empty table if none exists. Unmanaged files at its path raise `TableStateError`."""
        if self.exists():
            return
        if self.lake.files.names_in(self.location):
            raise TableStateError(
                f"{self.location} holds files that this lake did not write"
            )
        self._keep_note(TableMetadata(merge_schemas(StructType(), schema)))

    def schema(self) -> StructType:
        """The table's columns. Raises `TableStateError` if it is missing or half-written."""
        metadata = self._note()
        if metadata.unfinished:
            raise TableStateError(
                f"{self.path} is half-written; run the job that writes it again"
            )
        return metadata.schema

    def _scan(
        self, paths: Sequence[str], schema: StructType, placed: bool = False
    ) -> DataFrame:
        output_schema = (
            columns(schema, **{FILE: BIGINT, INDEX: BIGINT}) if placed else schema
        )
        if not paths:
            return empty_frame(self.lake.spark, output_schema)
        reader = self.lake.spark.read.format(self.lake.file_format).schema(schema)
        df = reader.load(list(paths), basePath=self.location)
        if placed:
            file_metadata = df.metadataColumn("_metadata")
            df = df.withColumns(
                {
                    FILE: xxhash64(file_metadata["file_path"]),
                    INDEX: file_metadata["row_index"],
                }
            )
        return select_columns(df, output_schema.names)

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns to avoid small files and split skewed partitions."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _save_by_folder(
        self, df: DataFrame, output_dir: str, arranged: bool, replaced: str = "static"
    ) -> int:
        """Write `df` with the table's partitioning, rebalancing first unless `arranged` is set."""
        if not arranged:
            return self._save(
                self._arranged(df), output_dir, self.partition_by, replaced
            )
        # Spark sorts each task's rows by partition value, and a sort that spills writes them twice.
        with limit_split_size(df.sparkSession):
            return self._save(df, output_dir, self.partition_by, replaced)

    def _save(
        self,
        df: DataFrame,
        output_dir: str,
        partition_by: Sequence[str],
        replaced: str = "static",
    ) -> int:
        """Write `df` and return the row count observed during the write."""
        observation = Observation()
        session_codec = df.sparkSession.conf.get(
            "spark.sql.parquet.compression.codec", None
        )
        options = (
            {"compression": self._codec} if self._codec and not session_codec else {}
        )
        df.observe(observation, count("*").alias("rows")).write.save(
            output_dir,
            format=self.lake.file_format,
            mode="overwrite",
            partitionBy=list(partition_by),
            partitionOverwriteMode=replaced,
            **options,
        )
        if replaced == "static":
            self.lake.files.note_as_own(output_dir)
        return observation.get["rows"]

    def _describe(self, write_no: int, mode: str, row_count: int) -> WriteRecord:
        return self.lake.audit.describe(
            write_no, self.path, mode, self.lake.file_format, row_count
        )

    @contextmanager
    def _replacing(
        self, partitions: Sequence[str], new_metadata: TableMetadata
    ) -> Iterator[None]:
        """Mark parts of the table as half-written, and leave the mark if the block fails."""
        self._keep_note(replace(self._note(), unfinished=partitions))
        yield
        self._keep_note(new_metadata)


def format_partition_dir(column: str, day: date | None) -> str:
    """Return the Hive-style directory name that Spark uses for a date partition."""
    return f"{column}={_NULL_PARTITION if day is None else day.isoformat()}"


def parse_partition_date(partition_dir: str) -> date | None:
    """Parse the date from a directory name produced by `format_partition_dir`."""
    value = partition_dir.partition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
