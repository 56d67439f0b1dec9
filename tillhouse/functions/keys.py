"""Hash-based surrogate keys, which any task can compute without coordination."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_KEY = -1


def row_hash(*columns: str) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, depends on which columns are null."""
    return F.xxhash64(*columns, *(F.isnull(column) for column in columns))


def version_key(business_key: str) -> Column:
    """Compute a dimension version's surrogate key. It is non-negative, so never ``UNKNOWN_KEY``."""
    return F.shiftrightunsigned(row_hash(business_key, "valid_from"), 1)
