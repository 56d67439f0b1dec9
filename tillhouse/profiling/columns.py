"""Generic table profiles. Values are compared exactly, using null-safe equality."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import total, sum_if
from tillhouse.functions.keys import row_hash
from tillhouse.functions.text import is_blank
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import in_small_tasks


@in_small_tasks
def overview(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing values in the string ``columns``, along with table size and duplicate rows."""
    summary_df = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .agg(
            total("_copies").alias("row_count"),
            (total("_copies") - F.count("*")).alias("duplicate_rows"),
            *(sum_if(is_blank(column), "_copies").alias(column) for column in columns),
        )
    )
    return summary_df.unpivot(
        ["row_count", "duplicate_rows"], list(columns), "column_name", "null_or_blank"
    ).select(
        "column_name",
        "row_count",
        F.lit(len(columns)).alias("column_count"),
        "null_or_blank",
        "duplicate_rows",
    )


@in_small_tasks
def key_uniqueness(rows: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Check that ``key`` is unique and non-null per ``within`` group, with row and key counts."""
    return (
        rows.groupBy(*within, key)
        .count()
        .groupBy(*within)
        .agg(
            total("count").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            sum_if(F.isnull(key), "count").alias("null_keys"),
        )
        .withColumn("is_unique", F.expr("distinct_keys = row_count AND null_keys = 0"))
    )


def profile_numeric_column(
    rows: DataFrame, column: str, parse: Callable[[Column], Column]
) -> DataFrame:
    """Return a string column's numeric range and its non-positive, null and unparseable counts."""
    number = F.col("number")
    # Cardinality is low, so group first and parse each distinct string once.
    value_counts_df = (
        rows.groupBy(column)
        .count()
        .withColumn("number", parse(F.col(column)).cast("double"))
    )
    return value_counts_df.agg(
        total("count").alias("row_count"),
        F.min(number).alias("min_value"),
        F.max(number).alias("max_value"),
        sum_if(number <= 0, "count").alias("non_positive_rows"),
        sum_if(F.isnull(column), "count").alias("null_rows"),
        sum_if(F.isnotnull(column) & number.isNull(), "count").alias(
            "unparseable_rows"
        ),
    )


@in_small_tasks
def repeated_keys(rows: DataFrame, key: Sequence[str], **figures: Column) -> DataFrame:
    """Return duplicate keys with their ``row_count`` and the aggregates given in ``figures``.

    Most keys are unique, so a first pass over key hashes drops them before the costly aggregation.
    """
    hashed_df = rows.withColumn("_key_hash", row_hash(*key))
    duplicate_hashes_df = (
        hashed_df.groupBy("_key_hash")
        .count()
        .where(F.col("count") > 1)
        .select("_key_hash")
    )
    return (
        skew_join(hashed_df, duplicate_hashes_df, ["_key_hash"], "left_semi")
        .groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            *(agg.alias(name) for name, agg in figures.items()),
        )
        .where(F.col("row_count") > 1)
    )


def most_frequent(
    rows: DataFrame, column: str, within: Sequence[str] = (), limit: int = 10
) -> DataFrame:
    """Return the most frequent values per ``within`` group, breaking ties by ascending value."""
    rank_window = Window.partitionBy(*within).orderBy(
        F.desc("row_count"), F.asc_nulls_last(column)
    )
    return (
        rows.groupBy(*within, column)
        .agg(F.count("*").alias("row_count"))
        .withColumn("frequency_rank", F.row_number().over(rank_window))
        .where(F.col("frequency_rank") <= limit)
    )


def find_orphan_keys(
    child_df: DataFrame,
    parent_df: DataFrame,
    key: str,
    normalise: Callable[[str], Column],
) -> DataFrame:
    """Return child keys with no matching parent, including null, with their ``line_count``.

    ``repairable`` indicates whether the ``normalised`` key matches a normalised parent key.
    """
    parent_keys_df = parent_df.select(key).distinct()
    normalised_keys_df = parent_keys_df.select(
        normalise(key).alias("normalised"), F.lit(True).alias("repairable")
    )
    return (
        child_df.groupBy(key)
        .agg(F.count("*").alias("line_count"))
        .join(parent_keys_df, key, "left_anti")
        .withColumn("normalised", normalise(key))
        .join(normalised_keys_df.distinct(), "normalised", "left")
        .select(
            key,
            "normalised",
            "line_count",
            F.isnotnull("repairable").alias("repairable"),
        )
    )
