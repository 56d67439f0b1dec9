"""SQL ``IN`` predicates for large lists of values."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_literal(value: int | str | date) -> str:
    if isinstance(value, int):
        return str(value)
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def isin_sql(expression: str, values: Iterable[int | str | date]) -> Column:
    """Build an ``isin`` predicate for a SQL expression with one JVM call, not one per value."""
    literals = ", ".join(map(sql_literal, values))
    return F.expr(f"{expression} IN ({literals})" if literals else "false")
