"""The audit log: one JSON file for every completed table write."""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wirelake.lake.files import HadoopFileSystem
from wirelake.operators.frames import empty_frame
from wirelake.schemas import INT, WRITE_RECORD, columns

logger = logging.getLogger(__name__)

AUDIT_RECORD = columns(WRITE_RECORD, write_no=INT)


@dataclass(frozen=True)
class WriteRecord:
    """Audit record for a completed write. `path` is relative to the lake root."""

    run_id: str
    write_no: int
    table_name: str
    written_at: str
    row_count: int
    path: str
    mode: str
    format: str

    def to_json(self) -> str:
        return json.dumps(asdict(self))


class AuditLog:
    """Records a run's table writes in the lake's `logs` directory."""

    def __init__(
        self, spark: SparkSession, files: HadoopFileSystem, folder: str
    ) -> None:
        self.run_id = str(uuid4())
        self.next_write_no: Callable[[], int] = count(1).__next__
        self._spark = spark
        self._files = files
        self._folder = folder

    def describe(
        self, write_no: int, path: str, mode: str, file_format: str, row_count: int
    ) -> WriteRecord:
        """Build the audit record for a write that has just completed."""
        return WriteRecord(
            run_id=self.run_id,
            write_no=write_no,
            table_name=path.rpartition("/")[2],
            written_at=datetime.now(UTC).isoformat(timespec="microseconds"),
            row_count=row_count,
            path=path,
            mode=mode,
            format=file_format,
        )

    def store(self, record: WriteRecord) -> None:
        """Write an audit record. Idempotent because the file name is derived from the record."""
        timestamp = datetime.fromisoformat(record.written_at).strftime("%Y%m%d_%H%M%S")
        file_stem = f"{record.table_name.lstrip('_.')}_{timestamp}_{record.run_id}_{record.write_no}"
        path = f"{self._folder}/{file_stem}.json"
        if not self._files.exists(path):
            self._files.publish_text(path, record.to_json())
            logger.info(
                "%s of %d rows to %s", record.mode, record.row_count, record.path
            )

    def exists(self) -> bool:
        """Return whether any run has written an audit record."""
        return self._files.exists(self._folder)

    def read(self) -> DataFrame:
        """Read the audit records from all runs."""
        if not self.exists():
            return empty_frame(self._spark, AUDIT_RECORD)
        return self._spark.read.schema(AUDIT_RECORD).json(self._folder)
