"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 6


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_if(condition: Column, column: str) -> Column:
    """Sum the non-null values in rows matching ``condition``, returning 0 if there are none."""
    return total(F.when(condition, F.col(column)))


def round_money(amount: Column | str) -> Column:
    """Round an amount to remove floating-point summation error, and normalize -0.0 to 0.0."""
    return F.round(amount, MONEY_DECIMALS) + 0.0
