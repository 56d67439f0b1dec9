"""Revenue by country, period and invoice, including cancellations and negative quantities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import round_money, total, sum_if
from tillhouse.functions.dates import utc_day
from tillhouse.operators.asof import asof_join
from tillhouse.operators.joins import skew_join
from tillhouse.plans import facts
from tillhouse.plans.dimensions import PRODUCT
from tillhouse.plans.silver import is_sale
from tillhouse.scratch import materialise
from tillhouse.sources.tables import LINE_COLUMNS


def by_country(fact_df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return net revenue by the customer's current country, in descending order."""
    customer_revenue = fact_df.groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue")
    )
    return (
        facts.with_current_country(customer_revenue, dim_customer)
        .groupBy("country")
        .agg(F.sum("revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country"))
    )


def calendar_rollup(fact_df: DataFrame) -> DataFrame:
    """Roll up sales by month, quarter and year, with a row for undated lines and a grand total."""
    month = F.trunc(utc_day("invoice_date"), "month").alias("month_start")
    # Pre-aggregate by invoice, because rollup duplicates each input row once per grouping level.
    invoices = fact_df.groupBy(month, "invoice_no").agg(
        F.count("*").alias("lines"),
        total("quantity").alias("quantity"),
        total("revenue").alias("revenue"),
        sum_if(F.col("is_cancellation"), "revenue").alias("cancelled"),
    )
    periods = {
        "year": F.year("month_start"),
        "quarter": F.quarter("month_start"),
        "month": F.month("month_start"),
    }
    level = (
        F.when(F.grouping("year") == 1, "total")
        .when(F.isnull("year"), F.when(F.grouping("month") == 0, "undated"))
        .when(F.grouping("quarter") == 1, "year")
        .when(F.grouping("month") == 1, "quarter")
        .otherwise("month")
    )
    metrics = {
        "line_count": F.sum("lines"),
        "invoice_count": F.count_distinct("invoice_no"),
        "net_quantity": F.sum("quantity"),
        "net_revenue": round_money(F.sum("revenue")),
        "cancelled_revenue": round_money(F.sum("cancelled")),
    }
    return (
        invoices.withColumns(periods)
        .rollup(*periods)
        .agg(
            level.alias("period_level"),
            *(value.alias(name) for name, value in metrics.items()),
        )
        .dropna(subset=["period_level", "line_count"])
        .select("period_level", *periods, *metrics)
    )


def invoice_totals(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return each invoice's net revenue and its counts of excluded and unvalued silver lines."""
    products = PRODUCT.current(dim_product, "product_key", "unit_price")
    is_excluded = F.isnull("product_key")
    return (
        skew_join(
            lines.where(F.col("invoice_no") != ""), products, ["stock_code"], "left"
        )
        .withColumn("revenue", facts.revenue())
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.count("*").alias("line_count"),
            F.count_if(is_excluded).alias("excluded_lines"),
            F.count_if(~is_excluded & F.isnull("revenue")).alias("unvalued_lines"),
            round_money(F.sum("revenue")).alias("net_revenue"),
            (F.count("revenue") == F.count("*")).alias("is_complete"),
        )
    )


def match_cancellations(lines: DataFrame) -> DataFrame:
    """Match each cancellation line to the customer's latest prior purchase of that product."""
    cancellations = materialise(lines.where("is_cancellation").select(*LINE_COLUMNS))
    sales = lines.where(
        is_sale() & (F.col("customer_id") != "") & (F.col("stock_code") != "")
    )
    keys = ["customer_id", "stock_code"]
    return asof_join(
        cancellations, sales, keys, "invoice_date", ["invoice_no", "quantity"]
    ).select(
        *LINE_COLUMNS,
        F.col("match.invoice_no").alias("sale_invoice_no"),
        F.col("match.invoice_date").alias("sale_invoice_date"),
        F.col("match.quantity").alias("sale_quantity"),
    )
