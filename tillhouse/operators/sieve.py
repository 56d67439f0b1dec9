"""Bloom filtering of rows, without a shuffle, against a key set too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import prevent_pushdown
from tillhouse.operators.joins import keeps_layout, skew_join
from tillhouse.operators.sizing import allows_broadcasts
from tillhouse.scratch import materialise

_MOST_WORDS = 2**21
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 4
# Number of hash bits needed to index a bit within a 64-bit word.
_BIT_INDEX_WIDTH = 6


class BloomFilter:
    """A Bloom filter over a materialised ``keys_df``, stored as a bounded table of 64-bit words.

    There are no false negatives, provided the key columns have the same names and types. The
    false-positive rate is under 1% for up to eight million keys, and rises beyond that.
    """

    def __init__(self, keys_df: DataFrame):
        self._columns = keys_df.columns
        self._size = min(keys_df.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
        words = (
            self._placed(keys_df).groupBy("_word").agg(F.bit_or("_bits").alias("_set"))
        )
        self._words = materialise(words)

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a non-null boolean column ``name`` that is true if the row's key might match."""
        joined = self._placed(rows).join(F.broadcast(self._words), "_word", "left")
        return joined.select(
            *rows.columns, F.expr("(_set & _bits) <=> _bits").alias(name)
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches."""
        marked = self.mark(rows, "_passes")
        return marked.where("_passes").drop("_passes"), marked.where(
            "NOT _passes"
        ).drop("_passes")

    def _placed(self, rows: DataFrame) -> DataFrame:
        shifts = range(0, _BITS_PER_KEY * _BIT_INDEX_WIDTH, _BIT_INDEX_WIDTH)
        bit_exprs = (
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in shifts
        )
        word_index = F.pmod(F.shiftright("_hash", shifts.stop), self._size)
        hashed = rows.withColumn("_hash", prevent_pushdown(F.xxhash64(*self._columns)))
        return hashed.withColumns(
            {"_word": word_index, "_bits": F.expr(" | ".join(bit_exprs))}
        )


def needs_bloom_filter(keys_df: DataFrame) -> bool:
    """Return whether broadcasts are enabled but ``keys_df`` is too large to broadcast."""
    return allows_broadcasts(keys_df.sparkSession) and not keeps_layout(keys_df)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` exactly to a materialised ``keys_df``, shuffling few unmatched rows."""
    keys_df = keys_df.select(*keys)
    dtypes_match = rows.select(*keys).dtypes == keys_df.dtypes
    if dtypes_match and needs_bloom_filter(keys_df):
        rows, _ = BloomFilter(keys_df).split(rows)
    return skew_join(rows, keys_df, keys, "left_semi")
