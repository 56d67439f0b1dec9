"""Date arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
_HOUR_BITS = 32
_HOUR_OFFSET = 2 ** (_HOUR_BITS - 1)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_key(day: Column | str) -> Column:
    """Return the month as a yyyyMM integer."""
    return F.year(day) * 100 + F.month(day)


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(day) * 100 + F.dayofmonth(day)


def encode_load_id(day: str = "ingestion_date", hour: str = "ingestion_hour") -> Column:
    """Pack a load's date and hour into a long that sorts by date, then hour.

    Spark can compute the minimum of a long with a hash aggregate; a struct needs a sort aggregate.
    """
    return (
        F.shiftleft(F.unix_date(day).cast("long"), _HOUR_BITS)
        + F.col(hour)
        + _HOUR_OFFSET
    )


def decode_load_date(load_id: Column) -> Column:
    """Extract the date from an ID produced by ``encode_load_id``."""
    return F.date_from_unix_date(F.shiftright(load_id, _HOUR_BITS).cast("int"))


def decode_load_hour(load_id: Column) -> Column:
    """Extract the hour from an ID produced by ``encode_load_id``."""
    return (load_id.bitwiseAND(2**_HOUR_BITS - 1) - _HOUR_OFFSET).cast("int")
