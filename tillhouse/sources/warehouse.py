"""Table storage: Parquet directories under one root, registered in Spark's catalog.

There are four write modes, and each can be retried after a failure:

* ``overwrite`` replaces the whole table with rows derived from other tables.
* ``replace`` replaces some partitions with rows derived from other tables.
* ``rewrite`` replaces partitions, or the whole table, with rows derived from the table itself.
* ``append`` adds rows.

Concurrent writes to the same table are not supported.
"""

import hashlib
import secrets
import threading
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse import files
from tillhouse.counting import ObservedDataFrame
from tillhouse.scratch import scratch_folder, register_cleanup
from tillhouse.session import temporary_settings, with_small_tasks
from tillhouse.sources.catalog import (
    CatalogRegistrar,
    TableOwnershipError,
    list_partitions,
    overwrite_partitions,
)
from tillhouse.sources.status import Status
from tillhouse.sources.tables import PARQUET_CODEC, Partition, Table, label

# On a local disk, Hadoop's checksum files nearly double the write time for many small partitions.
# Parquet pages already have their own checksums.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
# Appends temporarily change a session setting, so they must not run concurrently.
_APPEND_LOCK = threading.Lock()


class TableNotReady(RuntimeError):
    """The table was never written, or its last write did not finish."""


class Warehouse:
    """The tables under ``root``, registered in the catalog as ``<name>_<layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = (
            name or f"tillhouse_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self._options = {"compression": PARQUET_CODEC}
        if self.root.startswith("file:"):
            self._options |= _NO_CHECKSUM_OPTIONS
        self._mounted: dict[Table, DataFrame] = {}
        insert_options = {**self._options, "partitionOverwriteMode": "dynamic"}
        self.entries = CatalogRegistrar(spark, self.root, self.name, insert_options)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in a scratch folder. Cleanup also drops its namespaces."""
        warehouse = cls(spark, scratch_folder(spark))

        def drop_namespaces() -> None:
            for namespace in warehouse.entries.namespaces():
                spark.sql(f"DROP NAMESPACE {namespace} CASCADE")

        register_cleanup(drop_namespaces)
        return warehouse

    @staticmethod
    def is_at(spark: SparkSession, folder: str) -> bool:
        return files.exists(spark, f"{folder}/_status")

    def identifier(self, table: Table) -> str:
        return self.entries.identifier(table)

    def location(self, table: Table) -> str:
        return f"{self.root}/{table.path}"

    def mount(self, table: Table, df: DataFrame) -> None:
        """Register ``df`` as the source for an input table stored outside this warehouse."""
        self._mounted[table] = df

    def unmount(self, table: Table) -> None:
        del self._mounted[table]

    def holds(self, table: Table) -> bool:
        """Return whether the table exists, not counting an interrupted initial write."""
        status = self._status(table)
        return status is not None and (status.finished or status.replacing is not None)

    def partitions(self, table: Table) -> list[Partition]:
        """List the partitions of an existing table, including truncated ones."""
        if table in self._mounted:
            return table.partitions_of(self._mounted[table])
        self.entries.follow(table, self._status(table).version)
        return list_partitions(self.spark, self.identifier(table), table)

    def read(self, table: Table) -> DataFrame:
        """Read a table, raising ``TableNotReady`` if it is missing or partially written."""
        if table in self._mounted:
            return self._mounted[table]
        return self._rows(table, self._require_finished(table))

    def recover(self, table: Table) -> None:
        """Repair a corrupt status and finish an interrupted ``rewrite``. For the writer only."""
        status = Status.mend(self.spark, self._status_path(table))
        if status and status.staged:
            self.entries.follow(table, status.version)
            self._insert_staged(table, status)

    def prepare(self, table: Table) -> None:
        """Create or ``recover`` a table so that it is ready for a write."""
        self.recover(table)
        status = self._status(table) or self._claim(table, Status())
        self.entries.follow(table, status.version)

    def read_for_update(self, table: Table) -> DataFrame:
        """Read a table that the caller is about to modify, creating it empty if it is new.

        Rows from an interrupted ``append`` are included, so the caller can add only missing ones.
        """
        self.prepare(table)
        status = self._status(table)
        return self._rows(table, status) if status.appending else self.read(table)

    def read_outside(self, table: Table, partitions: Sequence[Partition]) -> DataFrame:
        """Read the rows outside ``partitions``, even after a failed write to those partitions."""
        self.prepare(table)
        status = self._require_whole_outside(table, map(label, partitions))
        return self._rows(table, status).where(~table.within(partitions))

    @with_small_tasks
    def overwrite(self, table: Table, df: DataFrame, clustered: bool = False) -> int:
        """Create or fully replace a table, and return the number of rows written.

        A fully written table stays readable until all of its new rows are computed. Rows already
        ``clustered`` by partition are written to a new table without a shuffle.
        """
        status = Status.mend(self.spark, self._status_path(table))
        if status is None:
            self._claim(table, Status(finished=False))
        elif status.finished:
            return self.rewrite(table, df, self.partitions(table))
        else:
            self._save(table, Status(finished=False))
        observed = ObservedDataFrame(table.laid_out(df, clustered))
        options = {**self._options, "partitionOverwriteMode": "static"}
        writer = table.writer(observed.rows).options(**options)
        writer.parquet(self.location(table), "overwrite", list(table.partition_by))
        finished_status = Status()
        self.entries.follow(table, finished_status.version)
        self._save(table, finished_status)
        return observed.total

    @with_small_tasks
    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Partition],
        clustered: bool = False,
    ) -> int:
        """Overwrite ``partitions`` with their rows in ``df``, truncating any that have none.

        If interrupted, the table is unreadable until the same partitions are replaced again.
        """
        self.prepare(table)
        labels = sorted(map(label, partitions))
        self._require_whole_outside(table, labels)
        self._save_known(table, Status(finished=False, replacing=labels))
        return self._insert(table, table.laid_out(df, clustered), labels)

    @with_small_tasks
    def rewrite(
        self, table: Table, df: DataFrame, partitions: Iterable[Partition] = ()
    ) -> int:
        """Overwrite ``partitions``, or a whole unpartitioned table, with rows derived from it.

        The rows are staged before the table is modified, so a later run can complete the write.
        """
        self.read_for_update(table)
        staging = files.ManagedFolder(self.spark, f"{self.root}/_staged")
        labels = sorted(map(label, partitions))
        status = Status(finished=False, replacing=labels, staged=f"{staging.path}/rows")
        try:
            df.select(*table.columns).write.parquet(status.staged)
        except Exception:
            staging.remove()
            raise
        self._save_known(table, status)
        rows_written = self._insert_staged(table, status)
        staging.remove()
        return rows_written

    @with_small_tasks
    def append(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Partition] = (),
        clustered: bool = False,
    ) -> int:
        """Append rows to a table. ``partitions`` lists the affected partitions, if known.

        If interrupted, the table is unreadable until its next write. Some rows may already be
        committed, so callers should append only those missing from ``read_for_update``.
        """
        self.read_for_update(table)
        labels = sorted(map(label, partitions))
        self._save_known(
            table, Status(finished=False, replacing=labels, appending=True)
        )
        observed = ObservedDataFrame(table.laid_out(df, clustered))
        # With the default attempt id, Hadoop would also commit leftover output from a killed job.
        attempt_conf = {
            "mapreduce.job.application.attempt.id": str(secrets.randbits(30))
        }
        with _APPEND_LOCK, temporary_settings(df.sparkSession, attempt_conf):
            table.writer(observed.rows).insertInto(self.identifier(table))
        self._save_known(table, Status())
        return observed.total

    def versions(self, tables: Sequence[Table]) -> list[str]:
        """Return each fully written table's version token, which changes on every write."""
        return [self._require_finished(table).version for table in tables]

    def mark_built(self, table: Table, input_versions: list[str]) -> None:
        """Record that a table is up to date with the given ``versions`` of its inputs."""
        version = self._require_finished(table).version
        self._save(table, Status(version=version, built_from=input_versions))

    def is_built(self, table: Table, inputs: Sequence[Table]) -> bool:
        """Return whether a table is fully written and built from its inputs' current versions."""
        try:
            return self._require_finished(table).built_from == self.versions(inputs)
        except TableNotReady:
            return False

    def _status_path(self, table: Table) -> str:
        return f"{self.root}/_status/{table}.json"

    def _status(self, table: Table) -> Status | None:
        return Status.load(self.spark, self._status_path(table))

    def _require_finished(self, table: Table) -> Status:
        status = self._status(table)
        if status is None:
            raise TableNotReady(f"{table} has not been built in {self.root}")
        if not status.finished:
            detail = f" in {', '.join(status.replacing)}" if status.replacing else ""
            raise TableNotReady(
                f"{table} is half written{detail}; run the job that writes it again"
            )
        return status

    def _require_whole_outside(self, table: Table, labels: Iterable[str]) -> Status:
        status = self._status(table)
        if status.replacing is None or not set(status.replacing) <= set(labels):
            return self._require_finished(table)
        return status

    def _rows(self, table: Table, status: Status) -> DataFrame:
        self.entries.follow(table, status.version)
        self.spark.catalog.refreshTable(self.identifier(table))
        return self.spark.table(self.identifier(table))

    def _save(self, table: Table, status: Status) -> None:
        status.save(self.spark, self._status_path(table))

    def _save_known(self, table: Table, status: Status) -> None:
        """Save the status of a write made through the catalog, and mark the catalog as in sync."""
        self._save(table, status)
        self.entries.note(table, status.version)

    def _claim(self, table: Table, status: Status) -> Status:
        """Reserve a new table's location. Fail if it exists, to protect unmanaged files."""
        if files.exists(self.spark, self.location(table)):
            raise TableOwnershipError(
                f"{self.location(table)} exists, but is no table of this warehouse"
            )
        self._save(table, status)
        return status

    def _insert_staged(self, table: Table, status: Status) -> int:
        staged_df = self.spark.read.schema(table.schema).parquet(status.staged)
        return self._insert(table, table.laid_out(staged_df), status.replacing)

    def _insert(self, table: Table, df: DataFrame, labels: Sequence[str]) -> int:
        rows_written = overwrite_partitions(self.identifier(table), table, df, labels)
        self._save_known(table, Status())
        return rows_written
