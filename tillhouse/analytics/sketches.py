"""Approximate aggregations using bounded-size sketches, where exact results are too expensive."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import Counts, log_counts
from tillhouse.functions.parsing import parse_quantity
from tillhouse.functions.text import is_cancellation, normalise_code
from tillhouse.plans import facts
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

DAILY_SUMMARIES = Table(
    "gold",
    "daily_order_summaries",
    "ingestion_date date, row_count bigint, invoices binary, stock_codes binary, customers binary",
)

# 2^14 registers take 8 KB and give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
# This many counters keep the error in a frequent value's count below 0.1% of all rows.
_FREQUENCY_COUNTERS = 10_000


def _keys() -> dict[str, Column]:
    return {
        "invoices": F.trim("invoice_no"),
        "stock_codes": normalise_code("stock_code"),
        "customers": F.trim("customer_id"),
    }


def _build_hll_sketch(value: Column) -> Column:
    """Build an HLL sketch, hashing values first so that empty strings are not skipped."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _HLL_PRECISION
    )


def build_daily_summaries(raw_orders: DataFrame) -> DataFrame:
    """Compute the row count and a mergeable HLL sketch of each key column per ingestion date."""
    return raw_orders.groupBy("ingestion_date").agg(
        F.count("*").alias("row_count"),
        *(_build_hll_sketch(key).alias(name) for name, key in _keys().items()),
    )


def write_summaries(
    warehouse: Warehouse, raw_orders: DataFrame, since: date | None
) -> Counts:
    """Build and write daily summaries, preserving existing ones dated before ``since``."""
    table = DAILY_SUMMARIES
    summaries = build_daily_summaries(raw_orders)
    if since is None:
        return log_counts(table, rows_written=warehouse.overwrite(table, summaries))
    history = warehouse.read_for_update(table).where(F.col("ingestion_date") < since)
    return log_counts(
        table, rows_written=warehouse.rewrite(table, history.unionByName(summaries))
    )


def estimate_cardinalities(summaries: DataFrame) -> DataFrame:
    """Estimate daily, monthly and overall distinct key counts using only the daily summaries."""
    level = (
        F.when(F.grouping("month") == 1, "total")
        .when(F.grouping("ingestion_date") == 1, "month")
        .otherwise("day")
    )
    estimates = {
        f"approx_{name}": F.hll_sketch_estimate(F.hll_union_agg(name))
        for name in _keys()
    }
    return (
        summaries.withColumn("month", F.trunc("ingestion_date", "month"))
        .rollup("month", "ingestion_date")
        .agg(
            level.alias("period_level"),
            F.coalesce("ingestion_date", "month").alias("period_start"),
            F.sum("row_count").alias("row_count"),
            *(estimate.alias(name) for name, estimate in estimates.items()),
        )
        .dropna(subset="row_count")
        .drop("month", "ingestion_date")
    )


def buyers_per_product(raw_orders: DataFrame) -> DataFrame:
    """Estimate distinct buyers per product. Duplicate rows do not affect the result."""
    invoice_no, stock_code, customer_id = _keys().values()
    is_sale = (parse_quantity(F.col("quantity")) > 0) & ~is_cancellation(invoice_no)
    return (
        raw_orders.where(is_sale & (stock_code != "") & (customer_id != ""))
        .groupBy(stock_code.alias("stock_code"))
        .agg(
            F.hll_sketch_estimate(_build_hll_sketch(customer_id)).alias("approx_buyers")
        )
    )


def revenue_quantiles(fact_df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th, 90th and 99th percentiles of line revenue per country."""
    percentiles = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    revenue_df = fact_df.where(F.isnotnull("revenue")).select(
        "customer_id", "revenue", "invoice_no"
    )
    quantiles = F.percentile_approx(
        "revenue", list(percentiles.values()), _QUANTILE_ACCURACY
    )
    return (
        facts.with_current_country(revenue_df, dim_customer)
        .groupBy("country")
        .agg(
            F.count("*").alias("line_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )


def find_frequent_keys(raw_orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers and products that account for at least ``min_share`` of rows, in one pass.

    Counts are approximate, so the reporting threshold is lowered to 75% of ``min_share``.
    """
    threshold = 0.75 * min_share
    max_keys = int(1 / threshold) + 1
    _, stock_code, customer_id = _keys().values()
    keys_df = raw_orders.select(
        customer_id.alias("customer_id"), stock_code.alias("stock_code")
    )
    summary = keys_df.agg(
        F.count("*").alias("rows"),
        *(
            F.expr(f"approx_top_k({key}, {max_keys}, {_FREQUENCY_COUNTERS})").alias(key)
            for key in keys_df.columns
        ),
    )
    return (
        summary.unpivot("rows", keys_df.columns, "key_column", "top")
        .select("rows", "key_column", F.inline("top").alias("key_value", "approx_rows"))
        .where(
            F.isnotnull("key_value")
            & (F.col("approx_rows") >= threshold * F.col("rows"))
        )
        .drop("rows")
    )
