"""The status file that records whether a table's last write completed.

Parquet tables have no transactions. The status file blocks reads of a partially written table and
lets writers resume after a failed run. Not every file system supports an atomic rename over an
existing file, so each status is written twice: first to a backup, then to the primary path.
If a failure corrupts either copy, the other remains intact.
"""

import json
import secrets
from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillhouse import files

_PARTIAL_WRITE_ERRORS = ("ChecksumException", "EOFException")


@dataclass(frozen=True)
class Status:
    """The write status of a table. Every write assigns a new ``version``."""

    finished: bool = True
    version: str = field(default_factory=lambda: secrets.token_hex(8))
    # Versions of the input tables that this table was last built from.
    built_from: list[str] | None = None
    # Labels of the affected partitions while a partition-level write is in progress.
    replacing: list[str] | None = None
    # Staging path for new rows that could not be recomputed after a failure.
    staged: str | None = None
    # Whether the incomplete write is append-only, leaving all existing rows intact.
    appending: bool = False

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Status | None":
        """Load the status at ``path``, if any. A corrupt file counts as an incomplete write."""
        try:
            text = files.read_text(spark, path)
            return None if text is None else cls(**json.loads(text))
        except ValueError:
            return _PARTIAL_WRITE_STATUS
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_WRITE_ERRORS:
                return _PARTIAL_WRITE_STATUS
            raise

    @classmethod
    def mend(cls, spark: SparkSession, path: str) -> "Status | None":
        """Load the status, restoring it from backup if corrupt. For the table's writer only."""
        status = cls.load(spark, path)
        if status is _PARTIAL_WRITE_STATUS:
            status = cls.load(spark, f"{path}.spare") or _PARTIAL_WRITE_STATUS
            status._write(spark, path)
        return status

    def save(self, spark: SparkSession, path: str) -> None:
        self._write(spark, f"{path}.spare")
        self._write(spark, path)

    def _write(self, spark: SparkSession, path: str) -> None:
        files.write_text(spark, path, json.dumps(asdict(self)))


_PARTIAL_WRITE_STATUS = Status(finished=False)
