"""A common interface for reports to read bronze, silver and gold, whether stored or derived."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.sizing import (
    broadcast_threshold,
    estimated_bytes,
    materialise_if_expensive,
)
from tillhouse.plans import facts, silver
from tillhouse.plans.dimensions import PRODUCT, Dimension
from tillhouse.scratch import materialise
from tillhouse.session import SMALL_SCAN_BYTES, small_tasks
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import ORDERS, Feed
from tillhouse.sources.tables import FACT_ORDERS
from tillhouse.sources.warehouse import Warehouse

# Approximate size ratio of the order files to their dimensions.
_ORDERS_PER_DIMENSION = 100


class StoredLayers:
    """Layers read from an existing warehouse. Jobs write their output to the same warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def bronze(self, feed: Feed, since: date | None = None) -> DataFrame:
        return _filter_ingested_since(self.warehouse.read(feed.bronze), since).select(
            *feed.raw_columns
        )

    def silver(self, feed: Feed) -> DataFrame:
        return self.warehouse.read(feed.silver)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.warehouse.read(dimension.table)

    def fact_lines(self) -> DataFrame:
        return self.warehouse.read(FACT_ORDERS)

    def unpriced_lines(self) -> DataFrame:
        return self.fact_lines()

    def lines_for_one_pass(self) -> DataFrame:
        return self.silver(ORDERS)


class DerivedLayers:
    """Layers derived on demand from an extract's bronze tables."""

    def __init__(self, extract: Extract):
        self._extract = extract
        self._dimensions: dict[Dimension, DataFrame] = {}

    @cached_property
    def warehouse(self) -> Warehouse:
        """A temporary warehouse for job output."""
        return Warehouse.temporary(self._extract.spark)

    def bronze(self, feed: Feed, since: date | None = None) -> DataFrame:
        return _filter_ingested_since(self._extract.bronze(feed), since)

    def silver(self, feed: Feed) -> DataFrame:
        return (
            self._order_lines
            if feed == ORDERS
            else silver.clean(feed, self.bronze(feed))
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        if dimension not in self._dimensions:
            self._dimensions[dimension] = materialise_if_expensive(
                dimension.build(self.silver(dimension.feed))
            )
        return self._dimensions[dimension]

    def fact_lines(self) -> DataFrame:
        """Return fact lines with product_key, price and revenue, but no other surrogate keys."""
        return facts.with_current_prices(self.silver(ORDERS), self.dimension(PRODUCT))

    def unpriced_lines(self) -> DataFrame:
        """Return a superset of the fact lines, for jobs that aggregate before joining prices."""
        return self.lines_for_one_pass()

    def lines_for_one_pass(self) -> DataFrame:
        """Return unmaterialised silver orders, so Spark can optimise away their shuffle."""
        return silver.clean_orders(self.bronze(ORDERS))

    @cached_property
    def _order_lines(self) -> DataFrame:
        """Silver orders, materialised once if the input is large.

        Large inputs either need ``small_tasks`` or would be read twice by salted joins.
        """
        raw = self.bronze(ORDERS)
        lines = silver.clean_orders(raw)
        max_bytes = _ORDERS_PER_DIMENSION * broadcast_threshold(raw.sparkSession)
        if estimated_bytes(raw) <= min(max_bytes, SMALL_SCAN_BYTES):
            return lines
        with small_tasks(raw.sparkSession):
            return materialise(lines)


Layers = StoredLayers | DerivedLayers


def open_layers(spark: SparkSession, folder: str) -> Layers:
    """Open the layers in ``folder``, which contains either a built warehouse or an extract."""
    if Warehouse.is_at(spark, folder):
        return StoredLayers(Warehouse(spark, folder))
    return DerivedLayers(Extract(spark, folder))


def _filter_ingested_since(raw: DataFrame, since: date | None) -> DataFrame:
    return raw if since is None else raw.where(F.col("ingestion_date") >= since)
