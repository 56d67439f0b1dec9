"""Profiling queries for the raw feeds. ``data_dir`` is a built warehouse or an extract."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.files import exists
from tillhouse.functions.parsing import parse_price, parse_quantity
from tillhouse.functions.text import normalise_code
from tillhouse.operators.frames import union_with_label
from tillhouse.plans.layers import open_layers
from tillhouse.profiling import ambiguity, columns, descriptions, files, orders
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.recording import Recording
from tillhouse.sources.tables import DAILY_PARTITION_COLUMNS

_CANDIDATE_KEYS = {
    CUSTOMERS: "customer_id",
    PRODUCTS: "stock_code",
    ORDERS: "invoice_no",
}


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's size, exact duplicate count and missing values per column.

    Use this as the initial profile of a feed. Strings containing only spaces count as missing.
    """
    layers = open_layers(spark, data_dir)
    profiles = {
        feed.name: columns.overview(layers.bronze(feed), feed.columns) for feed in FEEDS
    }
    return union_with_label("feed", profiles)


def profile_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV delivery's size, duplicates, and missing and unparseable values per column.

    Uses each file's own header and ingests nothing, so it also helps diagnose rejected files.
    ``data_dir`` may be a landing zone or an extract with recorded deliveries.
    """
    if exists(spark, f"{data_dir}/landing_files.parquet"):
        return files.profile_files(Recording.of(Extract(spark, data_dir)).restore())
    return files.profile_files(LandingZone(spark, data_dir))


def key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each feed's candidate key is unique within each ingestion date.

    Joining on a non-unique key causes row fan-out.
    """
    layers = open_layers(spark, data_dir)
    profiles = {
        feed.name: columns.key_uniqueness(
            layers.bronze(feed), key, within=DAILY_PARTITION_COLUMNS
        )
        for feed, key in _CANDIDATE_KEYS.items()
    }
    return union_with_label("feed", profiles)


def numeric_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range of raw prices and quantities, and count non-positive and invalid values.

    Nulls and unparseable strings are counted separately.
    """
    layers = open_layers(spark, data_dir)
    profiles = {
        "unit_price": columns.profile_numeric_column(
            layers.bronze(PRODUCTS), "unit_price", parse_price
        ),
        "quantity": columns.profile_numeric_column(
            layers.bronze(ORDERS), "quantity", parse_quantity
        ),
    }
    return union_with_label("column_name", profiles)


def repeated_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stock codes per snapshot, with distinct description and price counts.

    Exact duplicates are harmless. Conflicting descriptions or prices may exclude the product from
    the gold layer.
    """
    return columns.repeated_keys(
        open_layers(spark, data_dir).bronze(PRODUCTS),
        ["ingestion_date", "stock_code"],
        description_count=F.count_distinct("description"),
        price_count=F.count_distinct(parse_price(F.col("unit_price"))),
    )


def repeated_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer IDs per snapshot, with their distinct country count.

    Exact duplicates are harmless. If countries conflict, the dimension ignores that customer's
    rows for the day.
    """
    return columns.repeated_keys(
        open_layers(spark, data_dir).bronze(CUSTOMERS),
        ["ingestion_date", "customer_id"],
        country_count=F.count_distinct("country"),
    )


def country_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent raw country values in each customer snapshot.

    Shows how skewed the customer base is and whether a new spelling is becoming common.
    """
    raw = open_layers(spark, data_dir).bronze(CUSTOMERS)
    return columns.most_frequent(raw, "country", within=DAILY_PARTITION_COLUMNS)


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw customer IDs in orders that match no snapshot, and flag those fixed by trimming.

    Rows without an ID are grouped under a single null ID, separate from unknown IDs.
    """
    layers = open_layers(spark, data_dir)
    orphans_df = columns.find_orphan_keys(
        layers.bronze(ORDERS), layers.bronze(CUSTOMERS), "customer_id", F.trim
    )
    return orphans_df.drop("normalised").withColumnRenamed(
        "repairable", "matches_when_trimmed"
    )


def orphan_stock_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw stock codes in orders that match no snapshot, and check if normalising fixes them.

    The results justify trimming and upper-casing stock codes before joining.
    """
    layers = open_layers(spark, data_dir)
    return columns.find_orphan_keys(
        layers.bronze(ORDERS), layers.bronze(PRODUCTS), "stock_code", normalise_code
    ).select(
        "stock_code",
        F.col("normalised").alias("normalised_code"),
        "line_count",
        (~F.col("repairable")).alias("still_orphan"),
    )


def order_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of invoices, stock codes and customers in the order feed.

    Values are compared as raw strings, so formatting variants are counted separately.
    """
    return orders.count_cardinalities(open_layers(spark, data_dir).bronze(ORDERS))


def cancellation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancellations, negative quantities, and adjustments with and without a customer.

    An adjustment is a non-cancellation line with a non-positive quantity. If it has no customer,
    it is most likely a stock correction.
    """
    return orders.profile_cancellations(open_layers(spark, data_dir).bronze(ORDERS))


def stock_adjustments_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise likely stock corrections (non-positive, non-cancellation lines) per product.

    They are included in revenue like any other line, so these products' metrics are most affected.
    """
    return orders.adjustments_by_code(open_layers(spark, data_dir).bronze(ORDERS))


def invoice_grain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether (invoice, stock code) is unique before and after removing exact duplicates.

    Pairs that still repeat are the reason an order line is keyed on all five of its columns.
    """
    return orders.check_grain(open_layers(spark, data_dir).bronze(ORDERS))


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines, within a single load or across loads.

    The extra copies are exactly the rows removed by deduplication in the silver layer.
    """
    return orders.find_duplicate_lines(open_layers(spark, data_dir).bronze(ORDERS))


def invoice_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the range, validity and lateness of invoice timestamps per ingestion date.

    The lag shows how far back a day's late-arriving data can change the metrics.
    """
    return orders.invoice_date_coverage(open_layers(spark, data_dir).bronze(ORDERS))


def description_case_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile whether letter case separates products from stock notes, per snapshot.

    Product descriptions are mostly upper case and notes mostly are not. Filtering on case would
    drop the stock codes that have no upper-case description.
    """
    return descriptions.profile_letter_case(
        open_layers(spark, data_dir).bronze(PRODUCTS)
    )


def non_uppercase_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-upper-case descriptions as candidates for the operational term list.

    A description shared by many stock codes is rarely a real product.
    """
    return descriptions.find_non_upper_case_descriptions(
        open_layers(spark, data_dir).bronze(PRODUCTS)
    )


def codes_without_uppercase_description(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return rows for products that would be dropped by keeping only upper-case descriptions.

    Review them to see whether they are real products or only stock notes.
    """
    return descriptions.find_rows_without_upper_case(
        open_layers(spark, data_dir).bronze(PRODUCTS)
    )


def operational_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the product rows filtered out by each operational term, grouped by raw description.

    A term must match the whole description, so 'damaged box' does not match.
    """
    return descriptions.count_term_matches(
        open_layers(spark, data_dir).bronze(PRODUCTS)
    )


def price_ambiguity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stock codes by number of distinct prices at each cleaning stage.

    The stages are all rows, rows with a description, and rows whose description is not an
    operational term.
    """
    return ambiguity.price_histogram(open_layers(spark, data_dir).bronze(PRODUCTS))


def price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range of each stock code with multiple prices in a snapshot.

    Any rule can resolve a narrow range. A wide range needs an explicit decision.
    """
    return ambiguity.price_spread(open_layers(spark, data_dir).bronze(PRODUCTS))


def two_price_product_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows for stock codes with exactly two distinct prices in a snapshot.

    Results are reported once for all rows and once for rows with a description, which shows
    whether the second price comes from a row without one.
    """
    return ambiguity.rows_with_prices(open_layers(spark, data_dir).bronze(PRODUCTS), 2)


def price_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare min, max and mean price as strategies for resolving price conflicts.

    Returns one row per stock code and snapshot that still has multiple prices after stock notes
    are filtered out.
    """
    return ambiguity.price_strategies(open_layers(spark, data_dir).bronze(PRODUCTS))


def ambiguity_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order rows affected by excluding a snapshot's ambiguous products or customers.

    Measures the cost of excluding ambiguous keys instead of guessing their values.
    """
    layers = open_layers(spark, data_dir)
    raw_orders = layers.bronze(ORDERS)
    impacts = {
        PRODUCTS.name: ambiguity.product_impact(layers.bronze(PRODUCTS), raw_orders),
        CUSTOMERS.name: ambiguity.customer_impact(layers.bronze(CUSTOMERS), raw_orders),
    }
    return union_with_label("feed", impacts)
