"""Tables that are overwritten in place, suitable for data that can be rebuilt."""

from collections.abc import Collection
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame

from wirelake.errors import TableStateError
from wirelake.lake.evolution import merge_schemas
from wirelake.lake.scratch import materialized_briefly
from wirelake.lake.stored import (
    WHOLE_TABLE,
    StoredTable,
    TableMetadata,
    format_partition_dir,
    parse_partition_date,
)
from wirelake.operators.frames import empty_frame, in_days


class Table(StoredTable):
    """A table that is overwritten in place, either in full or by date partition."""

    def read(self) -> DataFrame:
        """Read all rows. Raises `TableStateError` if the last write did not finish."""
        schema = self.schema()
        return self._scan(
            [self.location] if self.lake.files.exists(self.location) else [], schema
        )

    def built_from(self) -> set[str]:
        """Return the last successful write's inputs, or an empty set if a full rebuild is needed."""
        if not self.exists():
            return set()
        metadata = self._note()
        return set() if WHOLE_TABLE in metadata.unfinished else set(metadata.built_from)

    def unfinished_days(self) -> set[date | None]:
        """The days that an interrupted `overwrite_days` may have left half-written."""
        return {
            parse_partition_date(partition)
            for partition in self._note().unfinished
            if partition != WHOLE_TABLE
        }

    def day_versions(self) -> dict[str, date | None]:
        """Return partition dates keyed by a version ID that changes whenever the partition is written."""
        names = self.lake.files.names_in(self.location)
        partition_dirs = [
            name for name in names if name.startswith(f"{self.partition_by[0]}=")
        ]
        return {
            f"{d}/{max(self._files_in(d), default='')}": parse_partition_date(d)
            for d in partition_dirs
        }

    def overwrite(
        self,
        df: DataFrame,
        *,
        probe: DataFrame | None = None,
        built_from: Collection[str] = (),
        arranged: bool = False,
    ) -> int:
        """Overwrite the whole table and return the row count. Empty input is skipped.

        `probe` is a cheaper DataFrame that is empty exactly when `df` is, such as its source.
        `built_from` records the inputs so a later refresh can detect new ones. Existing files are
        deleted only after `df` is staged in scratch storage, so a failed computation loses no data.
        Set `arranged` to skip the shuffle when each partition is already clustered in a few tasks.
        """
        write_no = self.lake.audit.next_write_no()
        self.declare(df.schema)
        if (df if probe is None else probe).isEmpty():
            return 0
        new_metadata = TableMetadata(df.schema, built_from=sorted(built_from))
        has_files = self.lake.files.exists(self.location)
        staging = (
            materialized_briefly(self.lake.spark, df) if has_files else nullcontext(df)
        )
        with staging as staged_df, self._replacing([WHOLE_TABLE], new_metadata):
            row_count = self._save_by_folder(staged_df, self.location, arranged)
            self.lake.audit.store(self._describe(write_no, "overwrite", row_count))
        return row_count

    def overwrite_days(
        self,
        df: DataFrame,
        days: Collection[date | None],
        *,
        built_from: Collection[str] = (),
        arranged: bool = False,
    ) -> int:
        """Overwrite the date partitions in `days` with the matching rows of `df`.

        Other partitions are untouched. A listed partition with no matching rows is deleted if the
        current run created it, and is otherwise overwritten with a zero-row file.
        `built_from`, if given, replaces the table's recorded inputs.
        Set `arranged` to skip the shuffle when each partition is already clustered in a few tasks.
        """
        write_no = self.lake.audit.next_write_no()
        self.declare(df.schema)
        metadata = self._note()
        partition_dirs = sorted(
            format_partition_dir(self.partition_by[0], day) for day in days
        )
        if not set(metadata.unfinished) <= set(partition_dirs):
            raise TableStateError(
                f"{self.path} is half-written outside the days to replace"
            )
        inputs = sorted(built_from or metadata.built_from)
        new_metadata = TableMetadata(
            merge_schemas(metadata.schema, df.schema), built_from=inputs
        )
        if not days:
            self._keep_note(new_metadata)
            return 0
        df = df.filter(in_days(self.partition_by[0], days))
        with self._replacing(partition_dirs, new_metadata):
            previous_files = {
                partition_dir: self._files_in(partition_dir)
                for partition_dir in partition_dirs
            }
            row_count = self._save_by_folder(
                df, self.location, arranged, replaced="dynamic"
            )
            # Dynamic partition overwrite skips partitions with no new rows, leaving stale files.
            empty_df = empty_frame(self.lake.spark, df.drop(*self.partition_by).schema)
            stale_dirs = [
                d
                for d, files in previous_files.items()
                if files and files == self._files_in(d)
            ]
            for partition_dir in stale_dirs:
                if not self.lake.files.remove_if_own(
                    f"{self.location}/{partition_dir}"
                ):
                    self._save(empty_df, f"{self.location}/{partition_dir}", ())
            if row_count or stale_dirs:
                self.lake.audit.store(
                    self._describe(write_no, "overwrite_days", row_count)
                )
        return row_count

    def _files_in(self, partition_dir: str) -> list[str]:
        return self.lake.files.names_in(f"{self.location}/{partition_dir}")
