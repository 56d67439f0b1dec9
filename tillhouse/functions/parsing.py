"""Strict parsers for raw values. Invalid input returns null instead of raising an error.

Spark's casts accept more than the feeds allow ('NaN', '1.5f', control characters), so each parser
validates the input against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_DECIMAL_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
# The order feed formats invoice timestamps as M/d/yyyy H:mm.
_INVOICE_TIME_PATTERN = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d\z"
# Matches a double-quoted field with backslash escapes.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"\\]++|\\.)*+"'


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line, including empty fields and ignoring quoted commas."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return F.size(F.split(unquoted, ","))


def prevent_pushdown(column: Column) -> Column:
    """Block predicate pushdown so downstream filters reuse the value instead of recomputing it.

    Spark pushes filters below projections by inlining their expressions, but not below generators.
    """
    return F.explode(F.array(column))


def parse_quantity(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding whitespace."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a finite double, allowing a sign, an exponent and surrounding whitespace."""
    price = text.try_cast("double")
    is_finite = F.abs(price) < float("inf")
    # Adding zero turns -0.0 into 0.0.
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite, price + 0.0)


def parse_invoice_time(text: Column) -> Column:
    """Parse a valid timestamp in the feed's exact format as UTC, ignoring the session time zone.

    Rearranging into ISO format and casting is twice as fast as parsing with a format pattern.
    """
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    month_and_day = F.replace(F.substring_index(text, "/", 2), F.lit("/"), F.lit("-"))
    time_of_day = F.substring_index(text, " ", -1)
    iso_string = F.concat(
        year, F.lit("-"), month_and_day, F.lit(" "), time_of_day, F.lit(":00Z")
    )
    return F.when(text.rlike(_INVOICE_TIME_PATTERN), iso_string.try_cast("timestamp"))
