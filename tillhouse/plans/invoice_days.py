"""Track the invoice days affected by a change.

Duplicates of a line always share its invoice day, so jobs only need to scan these days.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.counting import ObservedDataFrame
from tillhouse.functions.dates import SECONDS_PER_DAY, utc_day
from tillhouse.functions.lists import isin_sql
from tillhouse.plans.facts import UNDATED_MONTH
from tillhouse.scratch import materialise

_EPOCH = date(1970, 1, 1)
_MAX_RANGES = 8


@dataclass(frozen=True)
class InvoiceDays:
    """Distinct invoice days in ascending order. Size is bounded by date range, not row count."""

    days: tuple[date, ...] = ()
    includes_undated: bool = False

    @classmethod
    def of(cls, lines: DataFrame) -> "InvoiceDays":
        days = {
            day for (day,) in lines.select(utc_day("invoice_date")).distinct().collect()
        }
        return cls(tuple(sorted(days - {None})), None in days)

    @classmethod
    def while_storing(cls, lines: DataFrame) -> tuple[DataFrame, "InvoiceDays"]:
        """Materialise ``lines`` and collect their invoice days in the same pass."""
        epoch_days = F.collect_set(F.unix_date(utc_day("invoice_date")))
        observed = ObservedDataFrame(
            lines, numbers=epoch_days, dated=F.count("invoice_date")
        )
        materialised = materialise(observed.rows)
        days = (
            _EPOCH + timedelta(days=offset)
            for offset in sorted(observed.figures["numbers"])
        )
        return materialised, cls(
            tuple(days), observed.figures["dated"] < observed.total
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the days as a DataFrame with a single ``date`` column."""
        return spark.createDataFrame(
            pa.table({"date": pa.array(self.days, pa.date32())})
        )

    def hold_line(self) -> Column:
        """Return a predicate matching lines invoiced on these days. It never evaluates to null."""
        epoch_day_sql = f"floor(unix_seconds(invoice_date) / {SECONDS_PER_DAY})"
        is_included = isin_sql(
            epoch_day_sql, ((day - _EPOCH).days for day in self.days)
        )
        return F.when(F.isnull("invoice_date"), self.includes_undated).otherwise(
            is_included
        )

    def lines_in(self, lines: DataFrame) -> DataFrame:
        """Filter lines to these days, allowing partition pruning and file skipping."""
        if "invoice_month" in lines.columns:
            months = {day.year * 100 + day.month for day in self.days}
            lines = lines.where(
                isin_sql("invoice_month", sorted({UNDATED_MONTH, *months}))
            )
        predicates = [
            _coarse_range_predicate(start, end) for start, end in self._ranges()
        ]
        predicates.append("invoice_date IS NULL" if self.includes_undated else "false")
        return lines.where(" OR ".join(predicates)).where(self.hold_line())

    def _ranges(self) -> list[tuple[date, date]]:
        """Return up to ``_MAX_RANGES`` date ranges covering the days, split at the largest gaps."""
        day_pairs = zip(self.days, self.days[1:])
        gaps = [
            (day, next_day)
            for day, next_day in day_pairs
            if next_day - day > timedelta(days=1)
        ]
        largest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        starts = [*self.days[:1], *(next_day for _, next_day in largest_gaps)]
        ends = [*(day for day, _ in largest_gaps), *self.days[-1:]]
        return list(zip(starts, ends))


def _coarse_range_predicate(start: date, end: date) -> str:
    """Build a SQL predicate on invoice_date that covers at least ``start`` to ``end``.

    Scans misread Julian-era timestamp bounds, so the range is widened to avoid bounds before 1970.
    """
    upper = f"invoice_date <= TIMESTAMP '{max(end, _EPOCH)} 23:59:59.999999Z'"
    return (
        upper
        if start < _EPOCH
        else f"invoice_date >= TIMESTAMP '{start} 00:00:00Z' AND {upper}"
    )
