"""Profiles of the raw order feed. Counts include duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.aggregates import sum_if
from tillhouse.functions.dates import encode_load_id, utc_day
from tillhouse.functions.parsing import parse_invoice_time, parse_quantity
from tillhouse.functions.text import is_cancellation
from tillhouse.plans.silver import typed_orders
from tillhouse.profiling.columns import repeated_keys
from tillhouse.sources.tables import LINE_COLUMNS


def count_cardinalities(raw: DataFrame) -> DataFrame:
    """Return the row count and exact distinct counts of invoices, stock codes and customers."""
    return raw.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("invoice_no").alias("distinct_invoices"),
        F.count_distinct("stock_code").alias("distinct_stock_codes"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def _with_units(raw: DataFrame) -> DataFrame:
    return raw.withColumn("units", parse_quantity(F.col("quantity")))


def _is_adjustment() -> Column:
    """Return whether a row has a non-positive quantity and is not a cancellation."""
    return (F.col("units") <= 0) & ~is_cancellation(F.col("invoice_no"))


def profile_cancellations(raw: DataFrame) -> DataFrame:
    """Count cancellations, negative quantities, and adjustments with and without a customer."""
    is_anonymous = F.isnull("customer_id")
    return _with_units(raw).agg(
        F.count_if(is_cancellation(F.col("invoice_no"))).alias("cancellation_lines"),
        F.count_if(F.col("units") < 0).alias("negative_quantity_lines"),
        F.count_if(_is_adjustment() & is_anonymous).alias(
            "adjustments_without_customer"
        ),
        F.count_if(_is_adjustment() & ~is_anonymous).alias("adjustments_with_customer"),
    )


def adjustments_by_code(raw: DataFrame) -> DataFrame:
    """Return the line count and net quantity of stock adjustments per raw stock code."""
    return (
        _with_units(raw)
        .where(_is_adjustment())
        .groupBy("stock_code")
        .agg(F.count("*").alias("line_count"), F.sum("units").alias("net_quantity"))
    )


def check_grain(raw: DataFrame) -> DataFrame:
    """Find repeated (invoice, stock code) pairs and flag those that repeat after deduplication."""
    non_key_columns = F.struct("quantity", "invoice_date", "customer_id")
    return repeated_keys(
        raw,
        ["invoice_no", "stock_code"],
        distinct_lines=F.count_distinct(non_key_columns),
    ).withColumn("repeated_after_dedupe", F.col("distinct_lines") > 1)


def find_duplicate_lines(raw: DataFrame) -> DataFrame:
    """Find duplicate cleaned lines, with load count, raw variant count and ingestion date range."""
    return repeated_keys(
        typed_orders(raw.withColumn("spelling", F.struct(*LINE_COLUMNS))),
        LINE_COLUMNS,
        load_count=F.count_distinct(encode_load_id()),
        spelling_count=F.count_distinct("spelling"),
        first_ingestion_date=F.min("ingestion_date"),
        last_ingestion_date=F.max("ingestion_date"),
    ).withColumnRenamed("row_count", "copy_count")


def invoice_date_coverage(raw: DataFrame) -> DataFrame:
    """Return the invoice time range and undated, late and future row counts per ingestion date."""
    invoice_time = F.col("time")
    lag_days = F.datediff("ingestion_date", utc_day(invoice_time))
    # Many rows share the same minute, so parse each distinct string once per ingestion date.
    value_counts_df = raw.groupBy("ingestion_date", "invoice_date").count()
    return (
        value_counts_df.withColumn("time", parse_invoice_time(F.col("invoice_date")))
        .groupBy("ingestion_date")
        .agg(
            F.sum("count").alias("row_count"),
            sum_if(invoice_time.isNull(), "count").alias("undated_rows"),
            F.min(invoice_time).alias("first_invoice_date"),
            F.max(invoice_time).alias("last_invoice_date"),
            sum_if(lag_days > 0, "count").alias("late_rows"),
            sum_if(lag_days < 0, "count").alias("future_rows"),
            F.max(lag_days).alias("max_lag_days"),
        )
    )
