"""Data quality jobs. ``data_dir`` points to a built warehouse or an extract.

Jobs that persist results write to that warehouse, or to a temporary one for an extract. When
``since`` is set, they read bronze from that date onward and preserve results for earlier dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import defaults
from tillhouse.counting import log_counts
from tillhouse.operators.frames import union_with_label
from tillhouse.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from tillhouse.plans.layers import Layers, open_layers
from tillhouse.quality import (
    audits,
    completeness,
    conflicts,
    deliveries,
    exclusions,
    outliers,
    rules,
)
from tillhouse.quality.audits import StarSchema
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.recording import Recording
from tillhouse.sources.warehouse import Warehouse


def validate_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of an extract's deliveries would be loaded, and quarantine malformed lines.

    Returns one row per file, with its status and counts of data, blank, short and long lines.
    Ingestion silently accepts lines with too few or too many fields, so they are reported here.
    """
    return deliveries.validate(
        Recording.of(Extract(spark, data_dir)), Warehouse.temporary(spark)
    )


def missing_loads(
    spark: SparkSession, data_dir: str, run_date: date = defaults.RUN_DATE
) -> DataFrame:
    """Return snapshots and hourly loads that were expected before the run date but are missing.

    Row-level rules cannot detect a missing load or a stalled feed. ``usual_rows`` estimates the
    number of missing rows.
    """
    layers = open_layers(spark, data_dir)
    gaps = {
        feed.name: completeness.find_missing_loads(feed, layers.bronze(feed), run_date)
        for feed in FEEDS
    }
    return union_with_label("feed", gaps).select("feed", *ORDERS.stamps, "usual_rows")


def quarantine_orders(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Quarantine invalid raw order rows and return them with their violation flags.

    A valid row has an invoice number, a stock code, an integer quantity and a valid timestamp. Raw
    values are preserved so that the rows can be sent back to the source.
    """
    return _quarantine_feed(open_layers(spark, data_dir), ORDERS, since)


def quarantine_products(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Quarantine invalid raw product rows and return them with their violation flags.

    A valid row has a stock code, a numeric price, and a description that is neither blank nor an
    operational note.
    """
    return _quarantine_feed(open_layers(spark, data_dir), PRODUCTS, since)


def quality_scorecard(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Compute the daily failure rate of each feed rule to monitor source data quality.

    Rules with no failures are included. A single input row may fail multiple rules.
    """
    layers = open_layers(spark, data_dir)
    rules.write_scorecard(
        layers.warehouse, {feed: layers.bronze(feed, since) for feed in FEEDS}
    )
    return layers.warehouse.read(rules.SCORECARD).select(
        "feed",
        "ingestion_date",
        "rule_name",
        "checked_rows",
        "failed_rows",
        "failed_share",
    )


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact lines whose absolute quantity far exceeds the product's median.

    These likely typos pass validation, but a single one can exceed a country's total revenue.
    """
    return outliers.find_quantity_outliers(open_layers(spark, data_dir).fact_lines())


def customer_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflicting countries in customer snapshots excluded from the dimension.

    There is one row per customer, date and country, to help correct the source data.
    """
    states = conflicts.find_conflicting_states(
        CUSTOMER, open_layers(spark, data_dir).silver(CUSTOMERS)
    )
    return states.withColumnRenamed("state_count", "country_count")


def product_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conflicting descriptions and prices in product snapshots excluded from the dimension.

    There is one row per product, date and state. Blank descriptions and known operational notes
    do not count as conflicts.
    """
    return conflicts.find_conflicting_states(
        PRODUCT, open_layers(spark, data_dir).silver(PRODUCTS)
    )


def stale_current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current customers and products that the latest snapshot does not confirm.

    A version is not expired when its key disappears from the source, so it stays current
    indefinitely. Each row shows since when the key is stale and whether it is absent or conflicting.
    """
    layers = open_layers(spark, data_dir)
    stale_members = {
        dimension.name: conflicts.find_stale_members(
            dimension, layers.silver(dimension.feed), layers.bronze(dimension.feed)
        )
        for dimension in DIMENSIONS
    }
    return union_with_label("dimension", stale_members)


def excluded_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines excluded from the fact table because they have no valid product.

    The reason shows whether the stock code is missing, absent from all snapshots, never has a valid
    description, or always conflicts. Every silver line is either here or in the fact table.
    """
    layers = open_layers(spark, data_dir)
    lines = exclusions.find_excluded_lines(
        layers.silver(ORDERS), layers.bronze(PRODUCTS), layers.dimension(PRODUCT)
    )
    table = exclusions.EXCLUDED_LINES
    log_counts(table, rows_written=layers.warehouse.overwrite(table, lines))
    return layers.warehouse.read(table)


def unknown_customer_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the lines and revenue mapped to the Unknown customer by cause.

    A customer ID may be missing, absent from all snapshots, or always conflicting. Only the last
    two can be fixed.
    """
    layers = open_layers(spark, data_dir)
    return exclusions.unknown_customer_causes(
        layers.fact_lines(), layers.silver(CUSTOMERS), layers.dimension(CUSTOMER)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from bronze to gold for each feed and date.

    Each row is removed during cleaning, excluded from gold, absorbed into an existing version
    because it is unchanged, or loaded to gold. The four counts sum to the bronze count.
    """
    layers = open_layers(spark, data_dir)
    counts_by_feed = {
        dimension.feed.name: exclusions.reconcile_snapshots(
            dimension,
            layers.bronze(dimension.feed),
            layers.silver(dimension.feed),
            layers.dimension(dimension),
        )
        for dimension in DIMENSIONS
    }
    counts_by_feed[ORDERS.name] = exclusions.reconcile_orders(
        layers.bronze(ORDERS), layers.silver(ORDERS), layers.dimension(PRODUCT)
    )
    return union_with_label("feed", counts_by_feed)


def audit_single_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys in the stored dimensions without exactly one current version.

    A join on current versions drops the key's lines if there are none, and duplicates them if there
    are several.
    """
    return audits.single_current(StarSchema.at(spark, data_dir))


def audit_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys in the stored dimensions with malformed or overlapping validity ranges.

    Overlaps duplicate lines in a point-in-time join. Gaps are allowed.
    """
    return audits.validity_ranges(StarSchema.at(spark, data_dir))


def audit_fact_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or orphaned foreign keys in the stored fact table.

    Reports that join the dimension drop these lines. Only the date key is nullable.
    """
    return audits.fact_references(StarSchema.at(spark, data_dir))


def audit_fact_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored fact rows whose revenue does not equal quantity times unit price.

    The comparison is exact because the loader should perform the same multiplication.
    """
    return audits.fact_revenue(StarSchema.at(spark, data_dir))


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate surrogate keys in the stored star schema.

    ``distinct_rows`` distinguishes exact duplicates (1) from different rows that share a key.
    """
    return audits.duplicate_keys(StarSchema.at(spark, data_dir))


def audit_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all twelve audit checks on the stored star schema and return the result of each.

    A failed check does not stop the others. Results and all violations are written to the
    ``audit`` layer.
    """
    return audits.audit(
        StarSchema.at(spark, data_dir), open_layers(spark, data_dir).warehouse
    )


def _quarantine_feed(layers: Layers, feed: Feed, since: date | None) -> DataFrame:
    rules.quarantine(layers.warehouse, feed, layers.bronze(feed, since))
    quarantined = layers.warehouse.read(rules.QUARANTINE_TABLES[feed])
    return quarantined.select(*feed.raw_columns, *rules.violation_flags(feed))
