"""Normalization and predicates for raw feed text. Trimming removes only spaces, not tabs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inventory notes that appear in the product feed in place of a description.
OPERATIONAL_TERMS = (
    "check",
    "damaged",
    "found",
    "adjustment",
    "amazon",
    "dotcom",
    "wet damaged",
    "wet/rusty",
    "stock check",
)

CANCELLATION_PREFIX = "C"


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def is_upper_case(text: Column) -> Column:
    """Check whether the text is uppercase or has no letters. Returns null for null input."""
    return text == F.upper(text)


def normalise_code(code: Column | str) -> Column:
    """Trim and uppercase a stock code for use as the join key between orders and products."""
    return F.upper(F.trim(code))


def normalize_description(description: Column | str) -> Column:
    """Trim and lowercase a description for comparison with operational terms."""
    return F.lower(F.trim(description))


def is_operational(
    description: Column | str, terms: Sequence[str] = OPERATIONAL_TERMS
) -> Column:
    """Check whether the normalized description is in ``terms`` (lowercase). Never returns null."""
    return F.coalesce(normalize_description(description).isin(*terms), F.lit(False))


def is_cancellation(invoice_no: Column) -> Column:
    """Check whether the invoice number marks a cancellation. Returns null for null input."""
    return invoice_no.startswith(CANCELLATION_PREFIX)
