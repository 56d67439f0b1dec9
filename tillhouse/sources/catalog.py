"""Registration of warehouse tables in the Spark catalog.

The table directories are the source of truth, and catalog entries are synced from them. A warehouse
therefore behaves the same with a persistent metastore or a catalog that starts empty each session.
"""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import files
from tillhouse.counting import ObservedDataFrame
from tillhouse.functions.lists import sql_literal
from tillhouse.sources.tables import Partition, Table

_OWNER_PROPERTY = sql_literal("tillhouse.root")


class TableOwnershipError(RuntimeError):
    """Raised when a table's directory or catalog name is already in use by another owner."""


def list_partitions(
    spark: SparkSession, identifier: str, table: Table
) -> list[Partition]:
    """List a table's partitions from the catalog, including empty ones, without reading files."""
    if not table.partition_by:
        return []
    column_types = dict(field.split() for field in table.schema.split(","))

    def parse_value(segment: str) -> date | int | str:
        column, _, text = segment.partition("=")
        return {"date": date.fromisoformat, "string": str}.get(
            column_types[column], int
        )(text)

    partition_rows = spark.sql(f"SHOW PARTITIONS {identifier}").collect()
    return [tuple(map(parse_value, path.split("/"))) for (path,) in partition_rows]


def overwrite_partitions(
    identifier: str,
    table: Table,
    df: DataFrame,
    labels: Iterable[str],
    is_transactional: bool = False,
) -> int:
    """Run a dynamic partition overwrite, then truncate target partitions that received no rows."""
    observed = ObservedDataFrame(
        df, labels=F.collect_set(F.expr(table.partition_label))
    )
    if is_transactional:
        table.in_file_order(observed.rows).writeTo(identifier).overwritePartitions()
    else:
        table.writer(observed.rows).insertInto(identifier, overwrite=True)
    spark = df.sparkSession
    for empty_label in sorted(set(labels) - set(observed.figures["labels"])):
        spark.sql(
            f"INSERT OVERWRITE {identifier} {table.partition_clause(empty_label)} TABLE {{none}}",
            none=spark.createDataFrame([], table.schema)
            .drop(*table.partition_by)
            .limit(0),
        )
    return observed.total


class CatalogRegistrar:
    """Registers the tables under ``root`` as ``<name>_<layer>.<table>``, with write ``options``."""

    def __init__(
        self, spark: SparkSession, root: str, name: str, options: Mapping[str, str]
    ):
        self._spark = spark
        self._root = root
        self._name = name
        self._options = options
        self._versions: dict[Table, str] = {}

    def identifier(self, table: Table) -> str:
        return f"{self._namespace(table)}.{table.name}"

    @property
    def owner_mark(self) -> str:
        """The ``TBLPROPERTIES`` clause that marks a table as owned by this warehouse."""
        return f"TBLPROPERTIES ({_OWNER_PROPERTY} = {sql_literal(self._root)})"

    def has(self, identifier: str) -> bool:
        """Return whether the table exists. Raise ``TableOwnershipError`` if its owner differs."""
        if not self._spark.catalog.tableExists(identifier):
            return False
        owner = self._spark.sql(
            f"SHOW TBLPROPERTIES {identifier} ({_OWNER_PROPERTY})"
        ).first()
        if owner.value != self._root:
            raise TableOwnershipError(
                f"{identifier} exists, but is no table of {self._root}"
            )
        return True

    def follow(self, table: Table, version: str) -> None:
        """Sync a catalog entry with its directory, unless it is already at ``version``."""
        if self._versions.get(table) == version:
            return
        if table not in self._versions and not self.has(self.identifier(table)):
            self._create(table)
        if table.partition_by:
            self._spark.sql(f"REPAIR TABLE {self.identifier(table)} SYNC PARTITIONS")
        self.note(table, version)

    def note(self, table: Table, version: str) -> None:
        """Mark an entry as synced to ``version``, e.g. after a write through the catalog."""
        self._versions[table] = version

    def namespaces(self) -> set[str]:
        """Return the namespaces of all tables synced so far."""
        return set(map(self._namespace, self._versions))

    def _namespace(self, table: Table) -> str:
        return f"`{self._name}_{table.layer}`"

    def _create(self, table: Table) -> None:
        location = f"{self._root}/{table.path}"
        files.make_folder(self._spark, location)
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self._namespace(table)} "
            f"LOCATION {sql_literal(f'{self._root}/{table.layer}')}"
        )
        options = ", ".join(
            f"'{key}' '{value}'" for key, value in self._options.items()
        )
        self._spark.sql(
            f"CREATE TABLE {self.identifier(table)} ({table.schema}) USING parquet "
            f"{table.layout_clause} OPTIONS ({options}) LOCATION {sql_literal(location)} "
            f"{self.owner_mark}"
        )
