"""Reports on rows that are excluded from gold or mapped to the Unknown customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import total
from tillhouse.functions.text import normalise_code
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import skew_join
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, Dimension
from tillhouse.plans.silver import is_product_description
from tillhouse.sources.tables import LINE_COLUMNS, LINE_SCHEMA, Table

EXCLUDED_LINES = Table(
    "quality", "excluded_order_lines", f"{LINE_SCHEMA}, reason string", ("reason",)
)


def find_excluded_lines(
    lines: DataFrame, raw_products: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return silver order lines with no matching product version, with the exclusion reason."""
    source_products = raw_products.groupBy(
        normalise_code("stock_code").alias("stock_code")
    ).agg(F.bool_or(is_product_description()).alias("ever_described"))
    reason = (
        F.when(F.isnull("stock_code"), "no_code")
        .when(F.isnull("ever_described"), "unlisted")
        .when(~F.col("ever_described"), "unusable_description")
        .otherwise("conflicting")
    )
    excluded = skew_join(
        lines, PRODUCT.current(dim_product), ["stock_code"], "left_anti"
    )
    return skew_join(excluded, source_products, ["stock_code"], "left").select(
        *LINE_COLUMNS, reason.alias("reason")
    )


def unknown_customer_causes(
    fact: DataFrame, customers: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Aggregate Unknown customer lines and revenue by cause: missing, unlisted or conflicting."""
    customer_totals = fact.groupBy("customer_id").agg(
        F.count("*").alias("lines"), F.sum("revenue").alias("revenue")
    )
    unmatched = skew_join(
        customer_totals, CUSTOMER.current(dim_customer), ["customer_id"], "left_anti"
    )
    source_customers = customers.select(
        "customer_id", F.lit(True).alias("listed")
    ).distinct()
    cause = (
        F.when(F.isnull("customer_id"), "missing")
        .when(F.isnull("listed"), "unlisted")
        .otherwise("conflicting")
    )
    return (
        skew_join(unmatched, source_customers, ["customer_id"], "left")
        .groupBy(cause.alias("cause"))
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("customer_id").alias("customer_count"),
            F.sum("revenue").alias("total_revenue"),
        )
    )


def reconcile_snapshots(
    dimension: Dimension, raw_df: DataFrame, snapshots: DataFrame, versions: DataFrame
) -> DataFrame:
    """Reconcile a snapshot feed's daily row counts: removed, excluded, unchanged, new versions."""
    conflicts = dimension.history.conflicts(snapshots)
    conflict_flags = conflicts.withColumn("conflicts", F.lit(True))
    flagged = skew_join(snapshots, conflict_flags, conflicts.columns, "left")
    is_excluded = F.isnull(dimension.business_key) | F.isnotnull("conflicts")
    start_dates = dimension.members(versions).select(
        F.col("valid_from").alias("ingestion_date")
    )
    return _reconcile_counts(
        _aggregate_by_day(raw_df, bronze_rows=F.count("*")),
        _aggregate_by_day(
            flagged, silver_rows=F.count("*"), excluded_rows=F.count_if(is_excluded)
        ),
        _aggregate_by_day(start_dates, gold_rows=F.count("*")),
    )


def reconcile_orders(
    raw_df: DataFrame, lines: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Reconcile daily order row counts: duplicates, excluded lines and fact lines."""
    joined = skew_join(
        lines, PRODUCT.current(dim_product, "product_key"), ["stock_code"], "left"
    )
    return _reconcile_counts(
        _aggregate_by_day(raw_df, bronze_rows=F.count("*")),
        _aggregate_by_day(
            joined,
            silver_rows=F.count("*"),
            excluded_rows=F.count_if(F.isnull("product_key")),
            gold_rows=F.count("product_key"),
        ),
    )


def _aggregate_by_day(df: DataFrame, **counts: Column) -> DataFrame:
    agg_exprs = (count.alias(name) for name, count in counts.items())
    return df.groupBy("ingestion_date").agg(*agg_exprs)


def _reconcile_counts(*count_dfs: DataFrame) -> DataFrame:
    bronze, silver, excluded, gold = (
        total(f"{prefix}_rows") for prefix in ("bronze", "silver", "excluded", "gold")
    )
    return _aggregate_by_day(
        union_by_name(count_dfs),
        bronze_rows=bronze,
        removed_rows=bronze - silver,
        silver_rows=silver,
        excluded_rows=excluded,
        absorbed_rows=silver - excluded - gold,
        gold_rows=gold,
    )
