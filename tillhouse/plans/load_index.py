"""A partition-pruning index for looking up lines in silver orders.

Silver is partitioned by load, but lines are looked up by value. This small table lists each load's
invoice days, so an update only reads partitions that contain an affected day. Nearly every load
has undated lines, so those are indexed by a hash of their invoice number instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_day
from tillhouse.functions.keys import row_hash
from tillhouse.sources.tables import HOURLY_PARTITION_COLUMNS, LOAD_INDEX, SILVER_ORDERS
from tillhouse.sources.warehouse import Warehouse

_MAX_FILES = 100


def entries(lines: DataFrame) -> DataFrame:
    """Build index entries from cleaned lines that include their ingestion date and hour."""
    return lines.select(_index_key(), *HOURLY_PARTITION_COLUMNS).distinct()


def _index_key() -> Column:
    return F.coalesce(
        F.unix_date(utc_day("invoice_date")), row_hash("invoice_no")
    ).alias("locator")


class IndexedLines:
    """Silver orders and their load index. The index is rebuilt if it is stale."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.stored = warehouse.read_for_update(SILVER_ORDERS)
        if not warehouse.is_built(LOAD_INDEX, [SILVER_ORDERS]):
            warehouse.overwrite(LOAD_INDEX, entries(self.stored))

    def near(self, lines: DataFrame) -> DataFrame:
        """Return all rows from the silver partitions that may contain any of ``lines``."""
        lookup_keys = lines.select(_index_key()).distinct()
        loads = self._warehouse.read(LOAD_INDEX).join(
            lookup_keys, "locator", "left_semi"
        )
        return self.stored.where(
            SILVER_ORDERS.within(SILVER_ORDERS.partitions_of(loads))
        )

    def note(self, new_lines: DataFrame) -> None:
        """Update the index after a write to silver. Obsolete entries are harmless and are kept."""
        warehouse = self._warehouse
        index = warehouse.read(LOAD_INDEX)
        if len(index.inputFiles()) < _MAX_FILES:
            warehouse.append(LOAD_INDEX, entries(new_lines))
        else:
            warehouse.rewrite(LOAD_INDEX, index.union(entries(new_lines)).distinct())
        warehouse.mark_built(LOAD_INDEX, warehouse.versions([SILVER_ORDERS]))
