"""Price analytics: price changes, price-volume correlation and revenue by pricing strategy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import round_money, total
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranks import compute_correlations
from tillhouse.operators.sizing import in_small_tasks
from tillhouse.plans import facts
from tillhouse.plans.dimensions import PRODUCT
from tillhouse.scratch import materialise


@in_small_tasks
def price_vs_volume(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return the mean unit price and net quantity of each product with sales.

    Every line is valued at the product's current price, so the mean equals that price exactly.
    Lines are aggregated before the join to avoid skew from hot keys.
    """
    sales = lines.groupBy("stock_code").agg(F.sum("quantity").alias("sales_volume"))
    joined = sales.join(
        PRODUCT.current(dim_product, "product_key", "unit_price"), "stock_code"
    )
    price = F.col("unit_price").alias("avg_unit_price")
    return joined.select("product_key", "stock_code", price, "sales_volume")


def price_volume_correlation(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlations of price and net quantity across products."""
    result = compute_correlations(
        price_vs_volume(lines, dim_product), "avg_unit_price", "sales_volume"
    )
    return result.withColumnRenamed("points", "product_count")


def top_price_drops(
    dim_product: DataFrame, run_date: date, limit: int = 3
) -> DataFrame:
    """Return the top version-to-version price drops in the calendar month before ``run_date``."""
    month_end = run_date.replace(day=1) - timedelta(days=1)
    prev_price = F.lag("unit_price").over(
        Window.partitionBy("stock_code").orderBy("valid_from")
    )
    return (
        dim_product.select(
            "stock_code",
            "description",
            prev_price.alias("previous_unit_price"),
            "unit_price",
            (prev_price - F.col("unit_price")).alias("price_drop"),
            "valid_from",
        )
        .where(F.col("price_drop") > 0)
        .where(F.col("valid_from").between(month_end.replace(day=1), month_end))
        .orderBy(F.desc("price_drop"), "stock_code", "valid_from")
        .limit(limit)
    )


def revenue_restatement(fact_orders: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compare each product's revenue at the current price and at the price on the invoice date.

    A line is comparable only if both revenue values are non-null.
    """
    lines = fact_orders.select(
        "stock_code",
        "quantity",
        "invoice_date",
        "revenue",
        F.col("unit_price").alias("price_now"),
    )
    as_of_revenue = facts.revenue()
    is_comparable = F.isnotnull("revenue") & as_of_revenue.isNotNull()
    return (
        facts.join_as_of_invoice_day(lines, PRODUCT, dim_product, "unit_price", "left")
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_comparable).alias("comparable_lines"),
            F.count_if(is_comparable & F.expr("price_now != unit_price")).alias(
                "repriced_lines"
            ),
            round_money(total(F.when(is_comparable, F.col("revenue")))).alias(
                "current_revenue"
            ),
            round_money(total(F.when(is_comparable, as_of_revenue))).alias(
                "historical_revenue"
            ),
            round_money(total(F.col("revenue") - as_of_revenue)).alias("overstatement"),
        )
    )


def revenue_by_price_strategy(
    lines: DataFrame, products: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Compute revenue for always-ambiguous products at their latest min, mean and max prices."""
    latest_stats = F.max(F.struct("ingestion_date", "lowest", "mean", "highest")).alias(
        "latest"
    )
    prices = materialise(
        skew_join(products, PRODUCT.current(dim_product), ["stock_code"], "left_anti")
        .groupBy("stock_code", "ingestion_date")
        .agg(
            F.min("unit_price").alias("lowest"),
            F.avg("unit_price").alias("mean"),
            F.max("unit_price").alias("highest"),
        )
        .groupBy("stock_code")
        .agg(latest_stats)
    )
    sales = (
        skew_join(lines, prices.select("stock_code"), ["stock_code"], "left_semi")
        .groupBy("stock_code")
        .agg(F.count("*").alias("line_count"), total("quantity").alias("net_quantity"))
    )
    net_quantity = F.col("net_quantity")
    return sales.join(prices, "stock_code").select(
        "stock_code",
        "line_count",
        "net_quantity",
        F.col("latest.ingestion_date").alias("price_date"),
        (net_quantity * F.col("latest.lowest")).alias("revenue_at_min"),
        (net_quantity * F.col("latest.mean")).alias("revenue_at_avg"),
        (net_quantity * F.col("latest.highest")).alias("revenue_at_max"),
    )
