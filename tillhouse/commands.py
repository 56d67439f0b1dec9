"""CLI command handlers. Their docstrings are used as the commands' help text."""

from argparse import Namespace
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import bronze, build, rulings, stages
from tillhouse.quality import audits
from tillhouse.sources import exchange
from tillhouse.sources.catalog_warehouse import LAYERS, CatalogWarehouse
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import FEEDS, ORDERS, PRODUCTS
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import streams

INGEST_FEEDS = {f"ingest_{feed.name}": feed for feed in FEEDS}
STAGES = {
    stage.name: stage
    for stage in (
        *stages.STAGES,
        stages.BUILD_FACT_POINT_IN_TIME,
        stages.BUILD_REVENUE_BY_DAY,
    )
}
CLEANING_STAGES = {
    name: stage
    for name, stage in STAGES.items()
    if isinstance(stage, stages.CleaningStage)
}
STREAMS = {
    "silver_orders": (ORDERS, streams.silver_orders),
    "dim_product": (PRODUCTS, streams.dim_product),
    "fact_orders": (ORDERS, streams.fact_orders),
    "daily_revenue": (ORDERS, streams.daily_revenue),
    "load_monitor": (ORDERS, streams.load_monitor),
}


class AuditFailed(RuntimeError):
    """Raised when the star schema violates at least one audit rule."""


def build_all(spark: SparkSession, args: Namespace) -> None:
    """Load new files, then build silver and gold. Run it again to resume after a failure."""
    build.build(_warehouse(spark, args), _create_loader(spark, args), force=args.force)


def build_catalog(spark: SparkSession, args: Namespace) -> None:
    """Load new files and build silver and gold directly in catalog tables."""
    namespaces = dict(zip(LAYERS, args.namespaces))
    warehouse = CatalogWarehouse(spark, args.catalog, namespaces, args.format)
    build.build(warehouse, _create_loader(spark, args))


def update(spark: SparkSession, args: Namespace) -> None:
    """Load new files and incrementally update the affected silver and gold rows."""
    build.update(_warehouse(spark, args), _create_loader(spark, args))


def run_stage(spark: SparkSession, args: Namespace) -> None:
    """Run a single pipeline stage."""
    if args.stage in INGEST_FEEDS:
        build.ingest(
            _warehouse(spark, args),
            INGEST_FEEDS[args.stage],
            _create_loader(spark, args),
        )
    elif args.first or args.last:
        CLEANING_STAGES[args.stage].run(_warehouse(spark, args), args.first, args.last)
    else:
        build.run_stage(_warehouse(spark, args), STAGES[args.stage])


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Resume a stream. Without an interval, process all available data and stop."""
    warehouse = _warehouse(spark, args)
    if args.landing:
        stream = streams.bronze_orders(warehouse, LandingZone(spark, args.landing))
    elif args.update_from:
        stream = streams.whole_warehouse(
            warehouse, LandingZone(spark, args.update_from)
        )
    else:
        feed, make_stream = STREAMS[args.into]
        stream = make_stream(warehouse, streams.follow_bronze(warehouse, feed))
    stream.start(args.interval).awaitTermination()


def audit(spark: SparkSession, args: Namespace) -> None:
    """Check the star schema, store the violations, and fail if there are any."""
    warehouse = _warehouse(spark, args)
    audit_results = audits.audit(audits.StarSchema(warehouse.read), warehouse)
    audit_results.orderBy("table_name", "rule_name").show(truncate=False)
    if failed_count := audit_results.where("NOT passed").count():
        raise AuditFailed(
            f"{failed_count} of the rules failed; see {warehouse.root}/audit"
        )


def settle(spark: SparkSession, args: Namespace) -> None:
    """Resolve product snapshot conflicts with manual rulings and show the top revenue changes."""
    changes = rulings.apply_rulings(
        _warehouse(spark, args), spark.read.parquet(args.rulings)
    )
    changes.orderBy(F.desc(F.abs(F.col("new_revenue") - F.col("old_revenue")))).show(
        truncate=False
    )


def import_bronze(spark: SparkSession, args: Namespace) -> None:
    """Import historical snapshots and loads from an external source into bronze."""
    warehouse = _warehouse(spark, args)
    for feed in FEEDS:
        if args.extract:
            raw_df = Extract(spark, args.extract).bronze(feed)
        else:
            raw_df = exchange.read_bronze(spark, args.namespace, feed)
        bronze.import_history(warehouse, feed, raw_df)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the tables of the selected layers into another catalog, replacing existing copies."""
    warehouse = _warehouse(spark, args)
    for table in build.TABLES:
        if table.layer in args.layers:
            exchange.publish(warehouse, table, args.catalog, args.format)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, profile, check or model, or try a warehouse job on an extract."""
    parameters = {name: getattr(args, name) for name in args.parameters}
    result = args.query(spark, args.folder, **parameters)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.name)


def _create_loader(spark: SparkSession, args: Namespace) -> bronze.Loader:
    if args.landing:
        return partial(bronze.load_deliveries, landing=LandingZone(spark, args.landing))
    if args.files:
        return partial(
            bronze.load_snapshot_file, folder=args.files, day=args.date, hour=args.hour
        )
    return bronze.load_nothing
