"""Silver layer: normalise and cast raw values without applying business rules."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import decode_load_date, decode_load_hour, encode_load_id
from tillhouse.functions.parsing import (
    prevent_pushdown,
    parse_invoice_time,
    parse_price,
    parse_quantity,
)
from tillhouse.functions.text import (
    OPERATIONAL_TERMS,
    normalize_description,
    is_cancellation,
    normalise_code,
)
from tillhouse.operators.sieve import BloomFilter
from tillhouse.scratch import materialise
from tillhouse.session import small_tasks
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.tables import LINE_COLUMNS, SILVER_ORDERS

TimeParser = Callable[[Column], Column]

_MIN_LOAD_SENTINEL = -(2**63)


def clean_customers(raw: DataFrame) -> DataFrame:
    """Trim ids and countries. Keep all rows, including those with null ids or conflicting values."""
    return raw.select(
        F.trim("customer_id").alias("customer_id"),
        F.trim("country").alias("country"),
        "ingestion_date",
    )


def is_product_description(terms: Sequence[str] = OPERATIONAL_TERMS) -> Column:
    """Check that the description is neither blank nor an operational note. Never returns null."""
    return F.isnotnull("description") & ~normalize_description("description").isin(
        "", *terms
    )


def clean_products(
    raw: DataFrame,
    terms: Sequence[str] = OPERATIONAL_TERMS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Normalise stock codes, parse prices, and drop rows without a valid product description."""
    return raw.where(is_product_description(terms)).select(
        normalise_code("stock_code").alias("stock_code"),
        F.trim("description").alias("description"),
        parse_price(F.col("unit_price")).alias("unit_price"),
        "ingestion_date",
        *carried,
    )


def typed_orders(
    raw: DataFrame, parse_time: TimeParser = parse_invoice_time
) -> DataFrame:
    """Normalise and cast the five order line columns, keeping duplicates and all other columns."""
    return raw.withColumns(
        {
            "invoice_no": F.trim("invoice_no"),
            "stock_code": normalise_code("stock_code"),
            "quantity": parse_quantity(F.col("quantity")),
            "customer_id": F.trim("customer_id"),
        }
    ).withColumn("invoice_date", prevent_pushdown(parse_time(F.col("invoice_date"))))


def first_copies(typed: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Deduplicate lines, keeping the earliest load of each and excluding those in ``known``."""
    load_id = F.col("load")
    min_load_id = F.min("load").alias("load")
    lines = typed.select(*LINE_COLUMNS, encode_load_id().alias("load"))
    if known is None:
        deduped = lines.groupBy(*LINE_COLUMNS).agg(min_load_id)
    else:
        # Give known lines the lowest load id to filter them out without an anti-join's shuffle.
        lines = lines.union(known.select(*LINE_COLUMNS, F.lit(_MIN_LOAD_SENTINEL)))
        deduped = (
            lines.groupBy(*LINE_COLUMNS)
            .agg(min_load_id)
            .where(load_id > _MIN_LOAD_SENTINEL)
        )
    return _with_derived_columns(deduped, load_id)


def _with_derived_columns(lines: DataFrame, load: Column) -> DataFrame:
    return lines.select(
        *LINE_COLUMNS,
        decode_load_date(load).alias("ingestion_date"),
        decode_load_hour(load).alias("ingestion_hour"),
        is_cancellation(F.col("invoice_no")).alias("is_cancellation"),
    )


def clean_orders(
    raw: DataFrame, parse_time: TimeParser = parse_invoice_time
) -> DataFrame:
    """Clean order rows, remove exact duplicates across all loads, and flag cancellations."""
    return first_copies(typed_orders(raw, parse_time))


def clean_orders_in_place(raw: DataFrame) -> DataFrame:
    """Return the same rows as ``clean_orders``, partitioned for writing to silver.

    Expects raw rows that are already clustered by load. The first pass shuffles only row hashes.
    Rows with a unique hash can't be duplicates and need no shuffle. All others are deduplicated
    by exact comparison.
    """
    hash_cols = (
        F.trim("invoice_no"),
        normalise_code("stock_code"),
        parse_quantity(F.col("quantity")),
    )
    hashed = raw.withColumn("_line", F.xxhash64(*hash_cols))
    with small_tasks(raw.sparkSession):
        dup_hashes = materialise(
            hashed.groupBy("_line").count().where("count > 1").drop("count")
        )
    possible_duplicates, unique_rows = BloomFilter(dup_hashes).split(hashed)
    deduped = SILVER_ORDERS.laid_out(clean_orders(possible_duplicates))
    return _with_derived_columns(
        typed_orders(unique_rows), encode_load_id()
    ).unionByName(deduped)


def clean(feed: Feed, raw: DataFrame) -> DataFrame:
    """Apply the silver cleaning transform for the given feed."""
    return {CUSTOMERS: clean_customers, PRODUCTS: clean_products, ORDERS: clean_orders}[
        feed
    ](raw)


def is_sale() -> Column:
    """Check whether an order line is a sale rather than a cancellation or adjustment."""
    return (F.col("quantity") > 0) & ~F.col("is_cancellation")
