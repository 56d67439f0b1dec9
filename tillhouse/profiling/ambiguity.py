"""Profile raw keys with conflicting prices or countries in a snapshot, and their impact on orders.

Stock codes are compared as raw strings and prices as numbers. Unparseable prices are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import total
from tillhouse.functions.parsing import parse_price
from tillhouse.functions.text import is_operational, normalise_code
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sizing import in_small_tasks
from tillhouse.profiling.descriptions import LISTING_KEYS

# Each cleaning stage keeps a subset of the previous stage's rows.
STAGES = ("raw", "described", "usable")


def _is_usable() -> Column:
    return F.isnotnull("description") & ~is_operational("description")


def _parsed_price() -> Column:
    return parse_price(F.col("unit_price"))


def _count_prices_by_stage(raw: DataFrame) -> DataFrame:
    """Count ``distinct_prices`` per date and stock code at each ``stage`` where it has rows."""
    last_stage = (
        F.when(_is_usable(), 2).when(F.isnotnull("description"), 1).otherwise(0)
    )
    stage_counts = (
        F.count_if(F.isnotnull("price") & (F.col("last_stage") >= stage))
        for stage in range(len(STAGES))
    )
    return (
        raw.groupBy(*LISTING_KEYS, _parsed_price().alias("price"))
        .agg(F.max(last_stage).alias("last_stage"))
        .groupBy(*LISTING_KEYS)
        .agg(
            F.slice(F.array(*stage_counts), F.lit(1), F.max("last_stage") + 1).alias(
                "counts"
            )
        )
        .select(*LISTING_KEYS, F.posexplode("counts").alias("stage", "distinct_prices"))
        .withColumn("stage", F.lit(list(STAGES))[F.col("stage")])
    )


@in_small_tasks
def price_histogram(raw: DataFrame) -> DataFrame:
    """Count stock codes by number of distinct prices, per snapshot and cleaning stage."""
    return (
        _count_prices_by_stage(raw)
        .groupBy("ingestion_date", "stage", "distinct_prices")
        .agg(F.count("*").alias("code_count"))
    )


@in_small_tasks
def rows_with_prices(raw: DataFrame, price_count: int = 2) -> DataFrame:
    """Return rows for stock codes with exactly ``price_count`` distinct prices in a snapshot.

    The ``raw`` and ``described`` stages are evaluated separately.
    """
    stage_dfs = {"raw": raw, "described": raw.dropna(subset="description")}
    listings_df = _count_prices_by_stage(raw).where(
        F.col("distinct_prices") == price_count
    )
    join_keys = ["stage", *LISTING_KEYS]
    return skew_join(
        union_with_label("stage", stage_dfs),
        listings_df.select(*join_keys),
        join_keys,
        "left_semi",
    )


@in_small_tasks
def _find_conflicting_prices(raw: DataFrame) -> DataFrame:
    price = F.col("price")
    return (
        raw.withColumn("price", _parsed_price())
        .groupBy(*LISTING_KEYS)
        .agg(
            F.count_distinct(price).alias("distinct_prices"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.avg(price).alias("avg_price"),
        )
        .where(F.col("distinct_prices") > 1)
    )


def price_spread(raw: DataFrame) -> DataFrame:
    """Return the price range of each stock code with multiple prices in a snapshot."""
    price_range = F.col("max_price") - F.col("min_price")
    return (
        _find_conflicting_prices(raw)
        .drop("avg_price")
        .withColumn("price_range", price_range)
    )


def price_strategies(raw: DataFrame) -> DataFrame:
    """Return the min, max and mean price of stock codes whose usable rows have multiple prices."""
    price_count = F.col("distinct_prices").alias("price_count")
    conflicts_df = _find_conflicting_prices(raw.where(_is_usable()))
    return conflicts_df.select(
        *LISTING_KEYS, "min_price", "max_price", "avg_price", price_count
    )


def product_impact(raw_products: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Count order rows whose product has multiple prices among its usable rows, per snapshot."""
    price = F.when(_is_usable(), _parsed_price())
    return exclusion_impact(
        raw_products, raw_orders, "stock_code", price, normalise_code
    )


def customer_impact(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Count order rows whose customer has multiple countries, per snapshot."""
    return exclusion_impact(raw_customers, raw_orders, "customer_id", F.col("country"))


def exclusion_impact(
    snapshots: DataFrame,
    orders: DataFrame,
    key: str,
    value: Column,
    normalise: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Count keys with conflicting non-null values and their share of order rows, per snapshot."""
    ambiguous_keys_df = (
        snapshots.select("ingestion_date", key, value.alias("value"))
        .groupBy("ingestion_date", key)
        .agg((F.min("value") < F.max("value")).alias("is_ambiguous"))
        # Collapse unambiguous keys to one null per date, so dates without ambiguity are reported.
        .select(
            "ingestion_date", F.when(F.col("is_ambiguous"), normalise(key)).alias(key)
        )
        .distinct()
    )
    line_counts_df = orders.groupBy(normalise(key).alias(key)).agg(
        F.count("*").alias("lines")
    )
    affected_percent = F.try_divide(100 * F.col("affected_lines"), "total_lines")
    return (
        ambiguous_keys_df.join(line_counts_df, key, "left")
        .groupBy("ingestion_date")
        .agg(
            F.count(key).alias("ambiguous_keys"), total("lines").alias("affected_lines")
        )
        .withColumn("total_lines", orders.select(F.count("*")).scalar())
        .withColumn("affected_percent", affected_percent)
    )
