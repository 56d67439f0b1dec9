"""Definitions of the retailer's three source feeds."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.sources import tables
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Feed:
    """A source feed's CSV header, column names and target tables."""

    name: str
    header: str
    columns: tuple[str, ...]
    bronze: Table
    silver: Table

    @property
    def stamps(self) -> tuple[str, ...]:
        """The ingestion partition columns that identify a row's snapshot or load."""
        return self.bronze.partition_by

    @property
    def delivery_log(self) -> Table:
        """The log table with one row per processed delivery and its status at load time."""
        return Table(
            "bronze",
            f"{self.name}_deliveries",
            "file_id bigint, feed string, ingestion_date date, ingestion_hour int, "
            "delivered_at string, right_header boolean, data_lines bigint, status string",
        )

    @property
    def raw_columns(self) -> tuple[str, ...]:
        return (*self.columns, *self.stamps)

    @property
    def text_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)


CUSTOMERS = Feed(
    "customers",
    "CustomerID,Country",
    ("customer_id", "country"),
    tables.BRONZE_CUSTOMERS,
    tables.SILVER_CUSTOMERS,
)
PRODUCTS = Feed(
    "products",
    "StockCode,Description,UnitPrice",
    ("stock_code", "description", "unit_price"),
    tables.BRONZE_PRODUCTS,
    tables.SILVER_PRODUCTS,
)
ORDERS = Feed(
    "orders",
    "InvoiceNo,StockCode,Quantity,InvoiceDate,CustomerID",
    tables.LINE_COLUMNS,
    tables.BRONZE_ORDERS,
    tables.SILVER_ORDERS,
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS)


def lookup_feed_property(getter: Callable[[Feed], object]) -> Column:
    """Look up a property of the feed named in the ``feed`` column, or null if it is unknown."""
    return F.coalesce(
        *(F.when(F.col("feed") == feed.name, getter(feed)) for feed in FEEDS)
    )
