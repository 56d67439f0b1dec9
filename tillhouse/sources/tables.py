"""Table definitions for the bronze, silver and gold layers."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter

from tillhouse.functions.lists import isin_sql, sql_literal

# The values of a table's partition columns, such as (date,) or (date, hour).
Partition = tuple
_SEPARATOR = "/"

PARQUET_CODEC = "zstd"


def label(partition: Partition) -> str:
    """Format a partition as a string, such as ``2024-03-06/8``."""
    return _SEPARATOR.join(map(str, partition))


@dataclass(frozen=True)
class Table:
    """A table's name, schema and layout. The schema lists partition columns last.

    Within a partition, rows are distributed across files by ``split_by`` and sorted in each file by
    ``sort_by``. This enables file and page skipping on those columns and improves compression.
    """

    layer: str
    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    split_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def path(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    @property
    def columns(self) -> list[str]:
        return [field.split()[0] for field in self.schema.split(",")]

    @property
    def partition_label(self) -> str:
        """The SQL expression that computes a row's partition ``label``."""
        return f"concat_ws({', '.join([repr(_SEPARATOR), *self.partition_by])})"

    @property
    def layout_clause(self) -> str:
        """The ``PARTITIONED BY`` clause, or an empty string for an unpartitioned table."""
        return (
            f"PARTITIONED BY ({', '.join(self.partition_by)})"
            if self.partition_by
            else ""
        )

    def laid_out(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Select the table's columns and rebalance by partition unless already ``clustered``.

        Rebalancing coalesces small shuffle partitions and splits large ones.
        """
        df = df.select(*self.columns)
        if clustered or not self.partition_by:
            return df
        return df.hint("rebalance", *self.partition_by, *self.split_by)

    def in_file_order(self, df: DataFrame) -> DataFrame:
        if not self.sort_by:
            return df
        return df.sortWithinPartitions(*self.partition_by, *self.sort_by)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` with the table's sort order applied."""
        return self.in_file_order(df).write

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Collect the distinct partitions in ``df``. The date range bounds the result size."""
        return [
            tuple(row) for row in df.select(*self.partition_by).distinct().collect()
        ]

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Build a predicate that prunes the scan to the given partitions."""
        partitions = list(partitions)
        # The first-column filter can be pushed down to a metastore; Spark prunes by the exact one.
        leading_filter = isin_sql(
            self.partition_by[0], sorted({values[0] for values in partitions})
        )
        return leading_filter & isin_sql(self.partition_label, map(label, partitions))

    def partition_clause(self, partition_label: str) -> str:
        """Build the SQL ``PARTITION`` clause for a partition label."""
        pairs = zip(self.partition_by, partition_label.split(_SEPARATOR), strict=True)
        partition_spec = ", ".join(
            f"{column} = {sql_literal(value)}" for column, value in pairs
        )
        return f"PARTITION ({partition_spec})"


DAILY_PARTITION_COLUMNS = ("ingestion_date",)
HOURLY_PARTITION_COLUMNS = ("ingestion_date", "ingestion_hour")

# The order feed has no line id, so all five cleaned columns form a composite key.
LINE_COLUMNS = ("invoice_no", "stock_code", "quantity", "invoice_date", "customer_id")
LINE_SCHEMA = "invoice_no string, stock_code string, quantity int, invoice_date timestamp, customer_id string"

BRONZE_CUSTOMERS = Table(
    "bronze",
    "customers",
    "customer_id string, country string, file_id bigint, ingestion_date date",
    DAILY_PARTITION_COLUMNS,
)
BRONZE_PRODUCTS = Table(
    "bronze",
    "products",
    "stock_code string, description string, unit_price string, file_id bigint, ingestion_date date",
    DAILY_PARTITION_COLUMNS,
)
BRONZE_ORDERS = Table(
    "bronze",
    "orders",
    "invoice_no string, stock_code string, quantity string, invoice_date string, "
    "customer_id string, file_id bigint, ingestion_date date, ingestion_hour int",
    HOURLY_PARTITION_COLUMNS,
)

SILVER_CUSTOMERS = Table(
    "silver",
    "customers",
    "customer_id string, country string, ingestion_date date",
    DAILY_PARTITION_COLUMNS,
)
SILVER_PRODUCTS = Table(
    "silver",
    "products",
    "stock_code string, description string, unit_price double, ingestion_date date",
    DAILY_PARTITION_COLUMNS,
)
SILVER_ORDERS = Table(
    "silver",
    "orders",
    f"{LINE_SCHEMA}, is_cancellation boolean, ingestion_date date, ingestion_hour int",
    HOURLY_PARTITION_COLUMNS,
    sort_by=("invoice_date", "invoice_no"),
)
LOAD_INDEX = Table(
    "state",
    "order_load_index",
    "locator bigint, ingestion_date date, ingestion_hour int",
)

DIM_CUSTOMER = Table(
    "gold",
    "dim_customer",
    "customer_key bigint, customer_id string, country string, "
    "valid_from date, valid_to date, is_current boolean",
)
DIM_PRODUCT = Table(
    "gold",
    "dim_product",
    "product_key bigint, stock_code string, description string, unit_price double, "
    "valid_from date, valid_to date, is_current boolean",
)
DIM_DATE = Table(
    "gold",
    "dim_date",
    "date_key int, date date, day int, month int, month_name string, quarter int, year int, "
    "day_of_week string",
)
FACT_ORDERS = Table(
    "gold",
    "fact_orders",
    f"order_key bigint, {LINE_SCHEMA}, customer_key bigint, product_key bigint, date_key int, "
    "unit_price double, revenue double, is_cancellation boolean, unknown_customer boolean, "
    "invoice_month int",
    ("invoice_month",),
    split_by=("date_key",),
    sort_by=("date_key", "invoice_date", "invoice_no"),
)
FACT_POINT_IN_TIME = Table(
    "gold",
    "fact_orders_point_in_time",
    f"{LINE_SCHEMA}, product_valid_from date, unit_price double, revenue double, "
    "customer_valid_from date, country string",
)
REVENUE_BY_DAY = Table(
    "gold",
    "revenue_by_day",
    "invoice_day date, country string, line_count bigint, net_revenue double",
)
