"""Table import and export for external Spark catalogs, such as an Iceberg catalog."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.counting import log
from tillhouse.sources.feeds import Feed
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def read_bronze(spark: SparkSession, namespace: str, feed: Feed) -> DataFrame:
    """Read raw and ingestion columns from ``<namespace>.<feed>``, mapping any CSV header names."""
    column_mapping = dict(zip(feed.header.split(","), feed.columns, strict=True))
    df = spark.table(f"{namespace}.{feed.name}").withColumnsRenamed(column_mapping)
    return df.select(*feed.raw_columns)


def publish(
    warehouse: Warehouse, table: Table, catalog: str, table_format: str
) -> None:
    """Copy a built table to ``<catalog>.<layer>.<table>``, overwriting only a previous copy."""
    spark = warehouse.spark
    target = f"{catalog}.{table}"
    mode = "overwrite" if warehouse.entries.has(target) else "error"
    writer = warehouse.read(table).write.format(table_format).mode(mode)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {catalog}.{table.layer}")
    writer.saveAsTable(target, partitionBy=list(table.partition_by))
    spark.sql(f"ALTER TABLE {target} SET {warehouse.entries.owner_mark}")
    log.info("published %s", target)
