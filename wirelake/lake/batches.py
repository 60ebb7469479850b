"""Tables that gain a folder with each batch, and never change an earlier one."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Sequence
from datetime import date
from threading import RLock
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from wirelake.errors import VerificationError
from wirelake.lake.audit import WriteRecord
from wirelake.lake.evolution import merge_schemas
from wirelake.lake.stored import (
    SAFE_NAME_PATTERN,
    StoredTable,
    TableMetadata,
    format_partition_dir,
    parse_partition_date,
)
from wirelake.operators.frames import fingerprint
from wirelake.schemas import TEXT, columns

if TYPE_CHECKING:
    from wirelake.lake.layout import Lake

logger = logging.getLogger(__name__)

# The partition column that names a row's batch. Its values sort in the order of writing.
BATCH_COLUMN = "lake_batch"
# In rewritten days, the column that keeps the `BATCH` with which a row first came.
FIRST_BATCH_COLUMN = "lake_first_batch"

_COMMIT_MARKER_FILE = "_receipt.json"
# The schema of a batch that starts the table afresh. Earlier batches count no longer.
_BASE_SCHEMA_FILE = "_base.json"
# Starts the name of a batch that supersedes its days in all earlier ones, and no other name.
_REWRITE_PREFIX = "_rewrite-"

Days = Collection[date | None]


class _BatchedTable(StoredTable):
    """A table of numbered batch folders. A batch counts once its receipt is in its folder.

    A batch has a name, and is written at most once under that name. So a job that was stopped
    can simply be started again, and readers never see a batch that it left half-written.
    """

    def __init__(
        self,
        lake: Lake,
        path: str,
        partition_by: Sequence[str] = (),
        codec: str | None = None,
    ) -> None:
        super().__init__(lake, path, partition_by, codec)
        self._lock = RLock()
        # A completed batch never changes, so what its folder holds is listed only once.
        self._contents: dict[str, list[str]] = {}

    def batches(self) -> list[str]:
        """The names of the completed batches, oldest first."""
        return [
            name for name in self._completed() if not name.startswith(_REWRITE_PREFIX)
        ]

    def days_from(self, first_day: date) -> set[date]:
        """The days from `first_day` on that have a folder, in a table stored by day."""
        days = {day for day, _ in self._day_folders(None)}
        return {day for day in days if day is not None and day >= first_day}

    def _batch_folders(self) -> list[str]:
        names = self.lake.files.names_in(self.location)
        return [
            f"{self.location}/{name}" for name in names if name.startswith(BATCH_COLUMN)
        ]

    def _completed(self) -> dict[str, str]:
        """Each completed batch's folder by its name, from the latest fresh start on."""
        with self._lock:
            known = self._contents
            listed = {
                f: known.get(f) or self.lake.files.names_in(f)
                for f in self._batch_folders()
            }
            folders = [
                folder
                for folder, content in listed.items()
                if _COMMIT_MARKER_FILE in content
            ]
            known.update({folder: listed[folder] for folder in folders})
        bases = [
            place
            for place, folder in enumerate(folders)
            if _BASE_SCHEMA_FILE in known[folder]
        ]
        return {
            _batch_label(f).partition("-")[2]: f
            for f in folders[max(bases, default=0) :]
        }

    def _base(self) -> list[str]:
        """The label of the batch that last started the table afresh, if any did."""
        oldest = list(self._completed().values())[:1]
        return [
            _batch_label(folder)
            for folder in oldest
            if _BASE_SCHEMA_FILE in self._contents[folder]
        ]

    def _completed_before(self, batch: str | None) -> list[str]:
        completed = self._completed()
        end = list(completed).index(batch) if batch in completed else None
        return list(completed.values())[:end]

    def _day_folders(self, before: str | None) -> list[tuple[date | None, str]]:
        """The day folders of the completed batches with their days, oldest batch first."""
        return [
            (parse_partition_date(name), f"{folder}/{name}")
            for folder in self._completed_before(before)
            for name in self._contents[folder]
            if name.startswith(f"{self.partition_by[0]}=")
        ]

    def _write_batch(
        self,
        rows: DataFrame,
        batch: str | None,
        mode: str,
        probe: DataFrame | None,
        subfolders: Collection[str] = (),
        arranged: bool = False,
    ) -> int:
        write_no = self.lake.audit.next_write_no()
        batch = batch or f"{self.lake.audit.run_id}-{write_no}"
        if not re.fullmatch(SAFE_NAME_PATTERN, batch):
            raise ValueError(
                f"{batch!r} cannot name a batch: use letters, digits and _ . -"
            )
        with self._lock:
            self.declare(rows.schema)
            merge_schemas(self.schema(), rows.schema)
        completed = self._completed()
        if batch in completed:
            logger.warning(
                "%s holds batch %s already, so nothing is added", self.path, batch
            )
            return self._confirm(completed[batch])
        if (rows if probe is None else probe).isEmpty():
            return 0
        folder = self._next_folder(batch)
        row_count = self._save_by_folder(rows, folder, arranged)
        if row_count:
            for subfolder in subfolders:
                self.lake.files.make_folder(f"{folder}/{subfolder}")
            self._widen_schema(rows.schema)
            self._complete(folder, self._describe(write_no, mode, row_count))
        return row_count

    def _next_folder(self, batch: str) -> str:
        """A new batch's folder, whose number follows those of all completed batches."""
        numbers = [
            int(_batch_label(folder).partition("-")[0])
            for folder in self._completed().values()
        ]
        return (
            f"{self.location}/{BATCH_COLUMN}={max(numbers, default=0) + 1:08d}-{batch}"
        )

    def _widen_schema(self, batch_schema: StructType) -> None:
        with self._lock:
            stored = self.schema()
            if (widened := merge_schemas(stored, batch_schema)) != stored:
                self._keep_note(TableMetadata(widened, built_from=self._base()))

    def _complete(self, folder: str, record: WriteRecord) -> None:
        self.lake.files.publish_text(
            f"{folder}/{_COMMIT_MARKER_FILE}", record.to_json()
        )
        self.lake.audit.store(record)

    def _confirm(self, folder: str) -> int:
        """A completed batch's row count. Stores its audit record, if a stop prevented that."""
        record = WriteRecord(
            **json.loads(self.lake.files.read_text(f"{folder}/{_COMMIT_MARKER_FILE}"))
        )
        self.lake.audit.store(record)
        return record.row_count


class AppendTable(_BatchedTable):
    """A table that grows by batches and never changes a stored row.

    An overwrite or a rewrite supersedes folders. Those that the same run made are removed at once,
    and `superseded_folders` names the others.
    """

    def schema(self) -> StructType:
        """The table's columns. Raises `TableStateError` if it is missing."""
        note, base = self._note(), self._base()
        if note.built_from == base or not base:
            return super().schema()
        # The note is older than the latest fresh start, whose own schema is then the table's.
        text = self.lake.files.read_text(
            f"{self.location}/{BATCH_COLUMN}={base[0]}/{_BASE_SCHEMA_FILE}"
        )
        return StructType.fromJson(json.loads(text))

    def read(self, *, before: str | None = None, days: Days | None = None) -> DataFrame:
        """All rows, or those that the table held `before` a batch.

        With `days`, the folders of other days are not even listed.
        """
        names = self.batches()
        end = names.index(before) if before in names else None
        return self.read_batches(names[:end], days).drop(BATCH_COLUMN)

    def read_batch(self, name: str) -> DataFrame:
        """The rows of one batch; none if it had no rows."""
        return self.read_batches([name]).drop(BATCH_COLUMN)

    def read_batches(
        self, names: Collection[str], days: Days | None = None, *, placed: bool = False
    ) -> DataFrame:
        """The rows of the named batches, with `BATCH`, and if `placed` with `FILE` and `INDEX`."""
        completed = self._completed()
        named = {completed[name] for name in names if name in completed}
        rewrites = {
            folder
            for name, folder in completed.items()
            if name.startswith(_REWRITE_PREFIX)
        }
        rewrites = {folder for folder in rewrites if named and folder > min(named)}
        schema = columns(self.schema(), **{BATCH_COLUMN: TEXT})
        if days is None and not rewrites:
            return self._scan(sorted(named), schema, placed)

        current = self.current_folders(days)
        rows = self._scan([f for f in current if _parent(f) in named], schema, placed)
        if rewritten := [folder for folder in current if _parent(folder) in rewrites]:
            is_named = col(BATCH_COLUMN).isin(
                [_batch_label(folder) for folder in named]
            )
            rows = rows.union(self._scan_rewritten(rewritten, placed).filter(is_named))
        return rows

    def current_folders(self, days: Days | None = None) -> list[str]:
        """The folders that now hold the rows of all or some `days`, in a table stored by day."""
        by_day: dict[date | None, list[str]] = {}
        for day, folder in self._day_folders(None):
            if (
                _batch_label(_parent(folder))
                .partition("-")[2]
                .startswith(_REWRITE_PREFIX)
            ):
                by_day.pop(day, None)
            by_day.setdefault(day, []).append(folder)
        return [
            folder
            for day in by_day
            if days is None or day in days
            for folder in by_day[day]
        ]

    def superseded_folders(self) -> list[str]:
        """Folders that no read opens any more, for a retention policy to expire."""
        base = self._base()
        replaced = [
            folder
            for folder in self._batch_folders()
            if base and _batch_label(folder) < base[0]
        ]
        if len(self.batches()) == len(self._completed()):
            return replaced
        rewritten = {folder for _, folder in self._day_folders(None)} - {
            *self.current_folders()
        }
        return replaced + sorted(filter(self.lake.files.exists, rewritten))

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        *,
        probe: DataFrame | None = None,
    ) -> int:
        """Add rows and return their number. Appending a named batch again adds nothing.

        Columns match by name: new ones widen the table, and missing ones read as null. A changed
        type raises `SchemaError` before anything is written. A batch without rows is skipped;
        `probe` is a cheaper frame to test for that, such as the input of `rows`.
        """
        return self._write_batch(rows, batch, "append", probe)

    def overwrite(self, rows: DataFrame) -> int:
        """Start the table afresh with `rows` as its only batch. Without rows, nothing changes.

        The earlier batches count until the new one is complete, so a failure loses nothing.
        """
        write_no = self.lake.audit.next_write_no()
        self.declare(rows.schema)
        if rows.isEmpty():
            return 0
        folder = self._next_folder(f"{self.lake.audit.run_id}-{write_no}")
        row_count = self._save(self._arranged(rows), folder, self.partition_by)
        schema = merge_schemas(StructType(), rows.schema)
        self.lake.files.write_text(f"{folder}/{_BASE_SCHEMA_FILE}", schema.json())
        self._complete(folder, self._describe(write_no, "overwrite", row_count))
        self._remove_own_superseded()
        return row_count

    def rewrite_days(
        self, days: Days, arrange: Callable[[DataFrame], DataFrame]
    ) -> int:
        """Store the rows of `days` anew, with a file per day and partition that `arrange` makes.

        The copy counts only once it has been read back and found equal; otherwise this raises
        `VerificationError`. Rows stay in their batches, so no reader can tell the difference.
        """
        write_no = self.lake.audit.next_write_no()
        rows = self.read_batches(self.batches(), days)
        folder = self._next_folder(
            f"{_REWRITE_PREFIX}{self.lake.audit.run_id}-{write_no}"
        )
        copy = arrange(rows).withColumnRenamed(BATCH_COLUMN, FIRST_BATCH_COLUMN)
        row_count = self._save(copy, folder, self.partition_by)
        if fingerprint(self._scan_rewritten([folder])) != fingerprint(rows):
            raise VerificationError(f"rewriting {self.path} would change its rows")
        self._complete(folder, self._describe(write_no, "compact", row_count))
        self._remove_own_superseded()
        return row_count

    def _scan_rewritten(
        self, folders: Sequence[str], placed: bool = False
    ) -> DataFrame:
        schema = columns(self.schema(), **{FIRST_BATCH_COLUMN: TEXT})
        return self._scan(folders, schema, placed).withColumnRenamed(
            FIRST_BATCH_COLUMN, BATCH_COLUMN
        )

    def _remove_own_superseded(self) -> None:
        for folder in self.superseded_folders():
            self.lake.files.remove_if_own(folder)


class VersionedTable(_BatchedTable):
    """A table whose rows change. A merge reads the current version and publishes the next.

    Earlier versions are never touched, so a merge that fails leaves the table as it was. If the
    table is stored by day, a version holds only the days that changed.
    """

    def read(self, *, before: str | None = None, days: Days | None = None) -> DataFrame:
        """The current rows or those from `before` a batch, of all days or the given `days`."""
        newest = dict(self._parts(before))
        folders = [
            folder for day, folder in newest.items() if days is None or day in days
        ]
        return self._scan(folders, self.schema())

    def publish(
        self,
        rows: DataFrame,
        batch: str | None = None,
        *,
        days: Days = (),
        probe: DataFrame | None = None,
        arranged: bool = False,
    ) -> int:
        """Make `rows` the content of the table, or of the days they fall on and of `days`.

        Publishing a named batch again changes nothing, and neither does a batch without rows;
        `probe` is a cheaper frame to test for that. Rows that come `arranged`, with each day's in
        few tasks, are written without a shuffle.
        """
        superseded = [format_partition_dir(self.partition_by[0], day) for day in days]
        return self._write_batch(rows, batch, "merge", probe, superseded, arranged)

    def days_written_after(self, batch: str | None) -> set[date | None]:
        """The days that the versions after the named one replaced; with `None`, any version."""
        completed = self._completed()
        versions = list(completed.values())
        later = set(
            versions
            if batch is None
            else versions[versions.index(completed[batch]) + 1 :]
        )
        return {
            day for day, folder in self._day_folders(None) if _parent(folder) in later
        }

    def superseded_folders(self) -> list[str]:
        """Folders that only earlier versions need, for a retention policy to expire."""
        parts = self._parts(None)
        newest = dict(parts)
        return [folder for day, folder in parts if folder != newest[day]]

    def _parts(self, before: str | None) -> list[tuple[date | None, str]]:
        """The folders that supersede one another, by day. An undivided version is one part."""
        if self.partition_by:
            return self._day_folders(before)
        return [(None, version) for version in self._completed_before(before)]


def _batch_label(batch_folder: str) -> str:
    """A batch's number and name."""
    return batch_folder.rpartition("=")[2]


def _parent(folder: str) -> str:
    return folder.rpartition("/")[0]
