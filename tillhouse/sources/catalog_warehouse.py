"""A warehouse backed by a caller-provided catalog, with a configurable table format."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.counting import ObservedDataFrame
from tillhouse.functions.lists import sql_literal
from tillhouse.scratch import materialise
from tillhouse.session import with_small_tasks
from tillhouse.sources.catalog import (
    TableOwnershipError,
    list_partitions,
    overwrite_partitions,
)
from tillhouse.sources.tables import PARQUET_CODEC, Partition, Table, label
from tillhouse.sources.warehouse import TableNotReady, Warehouse

LAYERS = ("bronze", "silver", "gold")

_OWNER_PROPERTY = "tillhouse.table"
# Built-in file formats, which the session catalog stores as non-transactional directories.
_FILE_FORMATS = ("parquet", "orc", "avro", "json", "csv")


class CatalogWarehouse:
    """A ``Warehouse``-compatible build target for ``<catalog>.<namespace>.<table>`` tables.

    ``namespaces`` maps each layer to its namespace, and ``location`` is the root path for new ones.
    The catalog and format default to the session's, and namespaces default to the layer names.

    The table format handles commits, so no build status is tracked and a build runs every stage.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str | None = None,
        namespaces: Mapping[str, str] | None = None,
        table_format: str | None = None,
        location: str | None = None,
    ):
        self.spark = spark
        catalog = catalog or spark.catalog.currentCatalog()
        names = {layer: layer for layer in LAYERS} | dict(namespaces or {})
        self.namespaces = {layer: f"{catalog}.{name}" for layer, name in names.items()}
        self._format = table_format or spark.conf.get("spark.sql.sources.default")
        self._location = location
        self._has_commits = (
            catalog != "spark_catalog" or self._format.lower() not in _FILE_FORMATS
        )

    def identifier(self, table: Table) -> str:
        return f"{self.namespaces[table.layer]}.{table.name}"

    def holds(self, table: Table) -> bool:
        return self.spark.catalog.tableExists(self.identifier(table))

    def partitions(self, table: Table) -> list[Partition]:
        if self._has_commits:
            return table.partitions_of(self.read(table))
        return list_partitions(self.spark, self.identifier(table), table)

    def read(self, table: Table) -> DataFrame:
        if not self.holds(table):
            raise TableNotReady(f"{self.identifier(table)} has not been built")
        self.spark.catalog.refreshTable(self.identifier(table))
        return self.spark.table(self.identifier(table))

    def read_for_update(self, table: Table) -> DataFrame:
        self.prepare(table)
        return self.read(table)

    def read_outside(self, table: Table, partitions: Sequence[Partition]) -> DataFrame:
        return self.read_for_update(table).where(~table.within(partitions))

    def prepare(self, table: Table) -> None:
        """Create the table and its namespace if missing. Raise if the table has another owner."""
        identifier = self.identifier(table)
        owner_literal = sql_literal(str(table))
        if self.holds(table):
            owner = self.spark.sql(
                f"SHOW TBLPROPERTIES {identifier} ('{_OWNER_PROPERTY}')"
            ).first()
            if owner.value != str(table):
                raise TableOwnershipError(
                    f"{identifier} exists, but lacks the property {_OWNER_PROPERTY} = {owner_literal}"
                )
            return
        location_clause = (
            self._location
            and f"LOCATION {sql_literal(f'{self._location}/{table.layer}')}"
        )
        namespace = self.namespaces[table.layer]
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} {location_clause or ''}"
        )
        codec = (
            f", compression '{PARQUET_CODEC}'"
            if self._format.lower() == "parquet"
            else ""
        )
        options = (
            ""
            if self._has_commits
            else f"OPTIONS (partitionOverwriteMode 'dynamic'{codec})"
        )
        self.spark.sql(
            f"CREATE TABLE {identifier} ({table.schema}) USING {self._format} "
            f"{table.layout_clause} {options} TBLPROPERTIES ('{_OWNER_PROPERTY}' = {owner_literal})"
        )

    @with_small_tasks
    def overwrite(self, table: Table, df: DataFrame, clustered: bool = False) -> int:
        """Create or fully overwrite a table. Existing data is kept if computing ``df`` fails."""
        is_new = not self.holds(table)
        self.prepare(table)
        if table.partition_by and not self._has_commits:
            return self.replace(table, df, self.partitions(table), clustered)
        # Materialise first: Spark deletes an unpartitioned table's files before computing new rows.
        df = df if is_new or self._has_commits else materialise(df)
        observed = ObservedDataFrame(table.laid_out(df, clustered))
        if self._has_commits:
            table.in_file_order(observed.rows).writeTo(
                self.identifier(table)
            ).overwrite(F.lit(True))
        else:
            table.writer(observed.rows).insertInto(
                self.identifier(table), overwrite=True
            )
        return observed.total

    @with_small_tasks
    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Partition],
        clustered: bool = False,
    ) -> int:
        """Overwrite ``partitions`` with ``df``, truncating any that receive no rows."""
        self.prepare(table)
        df = table.laid_out(df, clustered)
        labels = list(map(label, partitions))
        return overwrite_partitions(
            self.identifier(table), table, df, labels, self._has_commits
        )

    @with_small_tasks
    def append(self, table: Table, df: DataFrame) -> int:
        self.prepare(table)
        observed = ObservedDataFrame(table.laid_out(df))
        table.writer(observed.rows).insertInto(self.identifier(table))
        return observed.total

    def recover(self, table: Table) -> None:
        """No-op: a failed write leaves no state to recover."""

    def versions(self, tables: Sequence[Table]) -> list[str]:
        return []

    def mark_built(self, table: Table, input_versions: list[str]) -> None:
        """No-op: the catalog may have other writers, so tables are never considered up to date."""

    def is_built(self, table: Table, inputs: Sequence[Table]) -> bool:
        return False


Store = Warehouse | CatalogWarehouse
