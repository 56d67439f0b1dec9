"""Gold layer: customer, product and date dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, utc_day
from tillhouse.functions.keys import UNKNOWN_KEY, version_key
from tillhouse.operators.history import Scd2History
from tillhouse.sources.feeds import CUSTOMERS, PRODUCTS, Feed
from tillhouse.sources.tables import DIM_CUSTOMER, DIM_PRODUCT, Table

UNKNOWN = "Unknown"


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension built from a feed's daily snapshots."""

    name: str
    feed: Feed
    table: Table
    business_key: str
    tracked: tuple[str, ...]
    has_unknown_member: bool = False

    @property
    def surrogate_key(self) -> str:
        return f"{self.name}_key"

    @property
    def history(self) -> Scd2History:
        return Scd2History((self.business_key,), self.tracked, "ingestion_date")

    def versions(self, snapshots: DataFrame) -> DataFrame:
        """Derive SCD2 versions from silver snapshots and assign surrogate keys."""
        return self._keyed(self.history.versions(snapshots))

    def build(self, snapshots: DataFrame) -> DataFrame:
        """Build the full dimension, including the Unknown member if configured."""
        return self._completed(self.versions(snapshots))

    def extend(self, existing_dim: DataFrame, new_snapshots: DataFrame) -> DataFrame:
        """Return the full dimension after merging snapshots newer than those it was built from."""
        versions = self.history.extend(self.members(existing_dim), new_snapshots)
        return self._completed(self._keyed(versions))

    def members(self, dim_df: DataFrame) -> DataFrame:
        """Return all versions in the dimension, excluding the Unknown member."""
        return dim_df.where(F.isnotnull(self.business_key))

    def current(self, dim_df: DataFrame, *columns: str) -> DataFrame:
        """Return one row per business key, with the given columns from its current version."""
        return (
            self.members(dim_df).where("is_current").select(self.business_key, *columns)
        )

    def _keyed(self, versions: DataFrame) -> DataFrame:
        key = version_key(self.business_key)
        if self.surrogate_key in versions.columns:
            key = F.coalesce(self.surrogate_key, key)
        return versions.withColumn(self.surrogate_key, key).select(*self.table.columns)

    def _completed(self, versions: DataFrame) -> DataFrame:
        if not self.has_unknown_member:
            return versions
        unknown_member = versions.sparkSession.range(1, numPartitions=1).select(
            F.lit(UNKNOWN_KEY).alias(self.surrogate_key),
            *(F.lit(UNKNOWN).alias(column) for column in self.tracked),
            F.lit(True).alias("is_current"),
        )
        return versions.unionByName(unknown_member, allowMissingColumns=True)


CUSTOMER = Dimension(
    "customer",
    CUSTOMERS,
    DIM_CUSTOMER,
    "customer_id",
    ("country",),
    has_unknown_member=True,
)
PRODUCT = Dimension(
    "product", PRODUCTS, DIM_PRODUCT, "stock_code", ("description", "unit_price")
)

DIMENSIONS = (CUSTOMER, PRODUCT)


def calendar(lines: DataFrame) -> DataFrame:
    """Build the date dimension, with one row per distinct invoice day."""
    return build_date_rows(
        lines.select(utc_day("invoice_date").alias("date")).dropna().distinct()
    )


def build_date_rows(dates: DataFrame) -> DataFrame:
    """Build date dimension rows from a ``date`` column of distinct dates."""
    return dates.select(
        date_key("date").alias("date_key"),
        "date",
        F.dayofmonth("date").alias("day"),
        F.month("date").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").alias("quarter"),
        F.year("date").alias("year"),
        F.date_format("date", "EEEE").alias("day_of_week"),
    )
