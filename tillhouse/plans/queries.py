"""Entry points that run each warehouse job end to end on an extract.

Each function sets up a temporary warehouse from the extract in ``data_dir``, runs its job and
returns the output. To run the same jobs on a persistent warehouse, use the CLI or
``tillhouse.plans.build``.
"""

import secrets
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import defaults
from tillhouse.operators.frames import union_with_label
from tillhouse.operators.history import Scd2History
from tillhouse.plans import build, facts, silver, stages
from tillhouse.plans.bronze import import_history, load_deliveries, load_nothing
from tillhouse.plans.dimensions import CUSTOMER, DIMENSIONS, PRODUCT
from tillhouse.plans.invoice_days import InvoiceDays
from tillhouse.scratch import materialise, scratch_folder, register_cleanup
from tillhouse.sources.catalog_warehouse import LAYERS, CatalogWarehouse
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.recording import Recording
from tillhouse.sources.tables import FACT_ORDERS, HOURLY_PARTITION_COLUMNS, LINE_COLUMNS
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import parallel_map
from tillhouse.trials import drill
from tillhouse.trials.trial import Sandbox


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest customer CSV files into bronze, overwriting the matching daily snapshots.

    Values are stored as raw strings so that cleaning rules can be changed later. For each date,
    the latest non-empty file with a valid header is used.
    """
    return _ingest_feed(spark, data_dir, CUSTOMERS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest product CSV files into bronze, overwriting the matching daily snapshots.

    As with customers, nothing is trimmed, cast or filtered, and other dates are unchanged.
    """
    return _ingest_feed(spark, data_dir, PRODUCTS)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order CSV files into bronze, overwriting the matching hourly partitions.

    Each file covers one date and hour, so a corrected file overwrites only that partition.
    """
    return _ingest_feed(spark, data_dir, ORDERS)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customers by trimming the values in every source row.

    Duplicates, null ids and conflicting countries are kept for the dimension build to resolve.
    """
    return Sandbox(spark, data_dir, CUSTOMERS).build(stages.CLEAN_CUSTOMERS)


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver products: normalise codes, parse prices, and drop blank rows and notes.

    Operational notes such as 'damaged' appear alongside the actual product row and would otherwise
    make the product look ambiguous. Unparseable prices become null.
    """
    return Sandbox(spark, data_dir, PRODUCTS).build(stages.CLEAN_PRODUCTS)


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver orders: cast and deduplicate lines, keeping the earliest load of each.

    Lines can be resent weeks later with different formatting, so deduplication runs after cleaning
    and across all loads. Cancellations are flagged and kept.
    """
    lines = Sandbox(spark, data_dir, ORDERS).build(stages.CLEAN_ORDERS)
    return lines.select(*LINE_COLUMNS, *HOURLY_PARTITION_COLUMNS, "is_cancellation")


def build_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 customer dimension, which tracks country and includes the Unknown member.

    Each row is one version. Days on which a customer has conflicting countries are ignored. Lines
    without a valid customer map to the Unknown member so that no revenue is lost.
    """
    return Sandbox(spark, data_dir, CUSTOMERS).build(stages.BUILD_DIM_CUSTOMER)


def build_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 product dimension, which tracks description and price.

    Each row is one version. Days on which a product has conflicting values are ignored, so a
    product with conflicts in every snapshot gets no version.
    """
    return Sandbox(spark, data_dir, PRODUCTS).build(stages.BUILD_DIM_PRODUCT)


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the distinct invoice days.

    Days without order lines are omitted. Day and month names are in English regardless of locale.
    """
    return Sandbox(spark, data_dir, ORDERS).build(stages.BUILD_DIM_DATE)


def build_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order fact table with dimension keys, current prices and revenue.

    Lines whose product has no version are dropped because they can't be priced. Lines with an
    unknown customer or no date are kept.
    """
    fact = Sandbox(spark, data_dir, *FEEDS).build(stages.BUILD_FACT_ORDERS)
    return fact.drop(*FACT_ORDERS.partition_by)


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the point-in-time fact table, with price and country as of each invoice day.

    Unlike the main fact table, it is unaffected by later price changes. Undated lines and lines
    that predate their product's first version are dropped.
    """
    return Sandbox(spark, data_dir, *FEEDS).build(stages.BUILD_FACT_POINT_IN_TIME)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all ten stages on the delivered files and return control totals for the ten tables.

    Each stage reads the tables written by upstream stages. The run stops at the first failure.
    """
    sandbox = Sandbox(spark, data_dir, *FEEDS)
    build.build(
        sandbox.warehouse, partial(load_deliveries, landing=sandbox.prepare_loading())
    )
    return build.control_totals(sandbox.warehouse)


def update_warehouse(
    spark: SparkSession, data_dir: str, cut_off: datetime = defaults.DELIVERY_CUT_OFF
) -> DataFrame:
    """Run two incremental updates and return the control totals.

    The first loads files delivered before ``cut_off`` and the second loads the rest. Each
    propagates only the changes from new, late and corrected files through the ten tables, with the
    same result as a full rebuild from all files delivered so far.
    """
    sandbox = Sandbox(spark, data_dir, *FEEDS)
    sandbox.build_history()
    recording = Recording.of(sandbox.extract, *FEEDS)
    landing = LandingZone(spark, scratch_folder(spark))
    is_before_cut_off = F.col("delivered_at") < F.lit(str(cut_off)).cast(
        "timestamp_ntz"
    )
    for batch_filter in (is_before_cut_off, ~is_before_cut_off):
        recording.where(batch_filter).restore(landing)
        build.update(sandbox.warehouse, partial(load_deliveries, landing=landing))
    return build.control_totals(sandbox.warehouse)


def build_into_catalog(
    spark: SparkSession,
    data_dir: str,
    catalog: str | None = None,
    table_format: str | None = None,
) -> DataFrame:
    """Build the ten tables twice in a catalog and describe their columns as consumers see them.

    Stages read and write catalog tables by name. The first build excludes the delivered files and
    the second includes them. The result lists each column's type, partition index and null count.
    """
    prefix = f"tillhouse_{secrets.token_hex(6)}"
    namespaces = {layer: f"{prefix}_{layer}" for layer in LAYERS}
    warehouse = CatalogWarehouse(
        spark, catalog, namespaces, table_format, scratch_folder(spark)
    )
    for namespace in warehouse.namespaces.values():
        register_cleanup(
            partial(spark.sql, f"DROP NAMESPACE IF EXISTS {namespace} CASCADE")
        )

    extract = Extract(spark, data_dir)
    parallel_map(
        spark, lambda feed: import_history(warehouse, feed, extract.bronze(feed)), FEEDS
    )
    build.build(warehouse, load_nothing)
    landing = Recording.of(extract, *FEEDS).restore()
    build.build(warehouse, partial(load_deliveries, landing=landing))
    return build.describe_tables(warehouse)


def clean_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date | None = defaults.CLEAN_FROM,
    last: date | None = None,
) -> DataFrame:
    """Clean a range of ingestion dates and return the row count of each silver partition.

    Silver initially lags bronze by several days, and the oldest bronze partitions have expired.
    Silver history outside the range is preserved and still used to deduplicate incoming lines.
    """
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    ingestion_date = F.col("ingestion_date")

    def clean_feed(feed: Feed) -> DataFrame:
        raw = extract.bronze(feed)
        stage = stages.get_stage_for_table(feed.silver)
        history = silver.clean(feed, raw.where(ingestion_date < defaults.CLEANED_UNTIL))
        warehouse.overwrite(feed.silver, history)
        import_history(
            warehouse,
            feed,
            raw.where(ingestion_date >= defaults.BRONZE_RETENTION_START),
        )
        stage.run(warehouse, first, last)
        partitions = warehouse.read(feed.silver).groupBy(*feed.stamps)
        return partitions.agg(F.count("*").alias("row_count"))

    counts = {
        feed.name: df for feed, df in parallel_map(spark, clean_feed, FEEDS).items()
    }
    processed = ingestion_date.between(
        first or ingestion_date, last or ingestion_date
    ).alias("processed")
    return union_with_label("feed", counts).select(
        "feed", *HOURLY_PARTITION_COLUMNS, "row_count", processed
    )


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a build after two failures and return line counts and quantities by country and day.

    Failures are injected during the order load and between the dimension and fact stages. Any
    lines lost or duplicated by a restart would show up in these totals.
    """
    sandbox = Sandbox(spark, data_dir, *FEEDS)
    drill.build_with_injected_failures(sandbox.warehouse, sandbox.prepare_loading())
    fact, dim_customer = map(sandbox.warehouse.read, (FACT_ORDERS, CUSTOMER.table))
    totals = facts.sum_by_country(fact, dim_customer, "date_key", "quantity")
    return totals.select(
        "country", "date_key", "line_count", F.col("quantity").alias("net_quantity")
    )


def scd2_user_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD2 history of each user's daily event type.

    This shows that the SCD2 logic is generic: it only needs key, tracked and date column names.
    """
    events = Extract(spark, data_dir).table("events").withColumn("day", F.to_date("ts"))
    return Scd2History(
        key=("user_id",), tracked=("event_type",), effective="day"
    ).versions(events)


def _ingest_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    sandbox = Sandbox(spark, data_dir, feed)
    load_deliveries(sandbox.warehouse, feed, sandbox.prepare_loading())
    return sandbox.warehouse.read(feed.bronze).select(*feed.raw_columns)
