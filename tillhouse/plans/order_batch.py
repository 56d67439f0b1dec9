"""Deduplicate a batch of raw orders against a table without shuffling the whole table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import row_hash
from tillhouse.functions.parsing import parse_invoice_time
from tillhouse.operators.joins import skew_join
from tillhouse.plans import silver
from tillhouse.plans.invoice_days import InvoiceDays
from tillhouse.session import small_tasks
from tillhouse.sources.tables import HOURLY_PARTITION_COLUMNS

_INVOICE_COLUMNS = ("invoice_no", "invoice_date")


class OrderBatch:
    """A batch of raw orders, with each load's cleaned ``invoices`` and the affected ``days``."""

    def __init__(self, raw: DataFrame):
        self.raw = raw
        cleaned_columns = F.trim("invoice_no"), parse_invoice_time(
            F.col("invoice_date")
        )
        invoices = raw.select(*_INVOICE_COLUMNS, *HOURLY_PARTITION_COLUMNS).distinct()
        invoices = invoices.withColumns(dict(zip(_INVOICE_COLUMNS, cleaned_columns)))
        with small_tasks(raw.sparkSession):
            self.invoices, self.days = InvoiceDays.while_storing(invoices)

    def lines_missing_from(self, existing: DataFrame) -> DataFrame:
        """Return the cleaned lines not yet in ``existing``. Safe to rerun after a partial append."""
        # Hash collisions are harmless: they only add a few candidates to the exact comparison.
        invoice_hash = row_hash(*_INVOICE_COLUMNS).alias("invoice")
        pruned = self.days.lines_in(existing).select("*", invoice_hash)
        candidates = skew_join(
            pruned, self.invoices.select(invoice_hash), ["invoice"], "left_semi"
        )
        return silver.first_copies(silver.typed_orders(self.raw), candidates)
