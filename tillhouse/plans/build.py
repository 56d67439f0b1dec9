"""End-to-end pipeline runs, from delivered files to the star schema."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import Counts, log
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import stages, updates
from tillhouse.plans.bronze import LoadResult, Loader
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.invoice_days import InvoiceDays
from tillhouse.plans.stages import STAGES, Stage
from tillhouse.scratch import scratch_scope
from tillhouse.sources import tables
from tillhouse.sources.catalog_warehouse import Store
from tillhouse.sources.feeds import FEEDS, ORDERS, Feed
from tillhouse.sources.tables import Partition, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import run_in_parallel, parallel_map

# The ten tables that a build writes.
TABLES = (*(feed.bronze for feed in FEEDS), *(stage.table for stage in STAGES))

_INTERNAL_COLUMNS = ("file_id", "invoice_month")


class StageFailed(RuntimeError):
    """Raised when a stage fails. Downstream stages do not run; repeat the call to resume."""

    def __init__(self, stage: str):
        super().__init__(f"stage {stage} failed")
        self.stage = stage


@contextmanager
def _wrap_stage_errors(name: str) -> Iterator[None]:
    log.info("running %s", name)
    try:
        yield
    except Exception as error:
        raise StageFailed(name) from error


@contextmanager
def _track_stage_build(warehouse: Store, stage: Stage) -> Iterator[None]:
    """Mark the stage's table as up to date once the block completes successfully."""
    with _wrap_stage_errors(stage.name):
        input_versions = warehouse.versions(stage.inputs)
        yield
        warehouse.mark_built(stage.table, input_versions)


def ingest(warehouse: Store, feed: Feed, load: Loader) -> LoadResult:
    """Run a single bronze stage."""
    with _wrap_stage_errors(f"ingest_{feed.name}"), scratch_scope():
        warehouse.recover(feed.bronze)
        return load(warehouse, feed)


def _ingest_all(warehouse: Store, load: Loader) -> dict[Feed, LoadResult]:
    return parallel_map(warehouse.spark, partial(ingest, warehouse, load=load), FEEDS)


def run_stage(warehouse: Store, stage: Stage) -> Counts:
    """Run a single silver or gold stage."""
    with _track_stage_build(warehouse, stage), scratch_scope():
        return stage.run(warehouse)


def build(
    warehouse: Store, load: Loader, plan: Sequence[Stage] = STAGES, force: bool = False
) -> dict[str, Counts]:
    """Build the bronze, silver, dimension and fact tables, and return the counts for each stage.

    Stages within a layer run in parallel, and a failure stops the build before the next layer.
    Unless ``force`` is set, a stage is skipped if its table is built and its inputs have not been
    written since, so repeating the call resumes an interrupted build.
    """
    loads = _ingest_all(warehouse, load)
    counts = {f"ingest_{feed.name}": result.counts for feed, result in loads.items()}
    return counts | _run_stale_stages(
        warehouse, _with_auxiliary_stages(warehouse, plan), force
    )


def _with_auxiliary_stages(warehouse: Store, plan: Sequence[Stage]) -> list[Stage]:
    """Add stages for the index that incremental updates need and, if present, the revenue table."""
    if not isinstance(warehouse, Warehouse):
        return list(plan)
    warehouse.recover(tables.REVENUE_BY_DAY)
    revenue_stages = (
        [stages.BUILD_REVENUE_BY_DAY] if warehouse.holds(tables.REVENUE_BY_DAY) else []
    )
    auxiliary = {
        tables.SILVER_ORDERS: [stages.INDEX_LOADS],
        tables.FACT_ORDERS: revenue_stages,
    }
    return [step for stage in plan for step in (stage, *auxiliary.get(stage.table, []))]


def _run_stale_stages(
    warehouse: Store, plan: Sequence[Stage], force: bool = False
) -> dict[str, Counts]:
    counts = {}
    for group in stages.group_independent_stages(plan):
        pending = [stage for stage in group if force or not stage.is_built(warehouse)]
        results = parallel_map(warehouse.spark, partial(run_stage, warehouse), pending)
        counts |= {stage.name: stage_counts for stage, stage_counts in results.items()}
    return counts


def update(warehouse: Warehouse, load: Loader) -> None:
    """Load new deliveries and incrementally update silver and gold.

    Falls back to ``build`` if the warehouse was not already up to date.
    """
    if not all(stage.is_built(warehouse) for stage in STAGES):
        build(warehouse, load)
        return
    _run_stale_stages(warehouse, _with_auxiliary_stages(warehouse, STAGES))
    changed = {
        feed: result.partitions for feed, result in _ingest_all(warehouse, load).items()
    }
    if not any(changed.values()):
        return
    dimensions = [dimension for dimension in DIMENSIONS if changed[dimension.feed]]
    with scratch_scope():
        changed_lines, *changed_members = run_in_parallel(
            warehouse.spark,
            partial(_update_lines, warehouse, changed[ORDERS]),
            *(
                partial(_update_dimension, warehouse, dim, changed[dim.feed])
                for dim in dimensions
            ),
        )
        with _track_stage_build(warehouse, stages.BUILD_FACT_ORDERS):
            fact_changes = updates.upsert_fact(
                warehouse, changed_lines, dict(zip(dimensions, changed_members))
            )
        if warehouse.holds(tables.REVENUE_BY_DAY) and not dimensions:
            with _track_stage_build(warehouse, stages.BUILD_REVENUE_BY_DAY):
                updates.refresh_revenue(warehouse, InvoiceDays.of(fact_changes))
    # A price or country change can affect any day's revenue, so it requires a full recompute.
    _run_stale_stages(warehouse, _with_auxiliary_stages(warehouse, STAGES))


def _update_dimension(
    warehouse: Warehouse, dimension: Dimension, snapshots: Sequence[Partition]
) -> DataFrame:
    """Update a feed's silver table and dimension, and return the changed dimension members.

    Snapshots newer than all existing ones are merged incrementally. Late-arriving or corrected
    snapshots require restating history.
    """
    table = dimension.feed.silver
    (earliest,) = min(snapshots)
    with _track_stage_build(warehouse, stages.get_stage_for_table(table)):
        is_append_only = (
            warehouse.read(table).where(F.col("ingestion_date") >= earliest).isEmpty()
        )
        updates.refresh_snapshots(warehouse, dimension.feed, snapshots)
    with _track_stage_build(warehouse, stages.get_stage_for_table(dimension.table)):
        members = updates.Members(warehouse, dimension)
        if is_append_only:
            new_snapshots = warehouse.read(table).where(table.within(snapshots))
            updates.merge_snapshots(warehouse, dimension, new_snapshots)
        else:
            updates.restate_dimension(warehouse, dimension, snapshots)
        return members.changes()


def _update_lines(warehouse: Warehouse, loads: Sequence[Partition]) -> DataFrame | None:
    """Update silver orders and the date dimension, and return the changed order lines, if any."""
    if not loads:
        return None
    with _track_stage_build(warehouse, stages.CLEAN_ORDERS):
        changed_lines = updates.merge_order_loads(warehouse, loads)
    with _track_stage_build(warehouse, stages.BUILD_DIM_DATE):
        updates.refresh_calendar(warehouse, changed_lines)
    return changed_lines


def control_totals(warehouse: Store) -> DataFrame:
    """Return one row per table in ``TABLES``, with its row count and applicable control totals."""
    current_rows = F.count_if("is_current").alias("current_rows")
    net_quantity = F.sum("quantity").alias("net_quantity")
    totals = {
        tables.DIM_CUSTOMER: [current_rows],
        tables.DIM_PRODUCT: [current_rows],
        tables.SILVER_ORDERS: [net_quantity],
        tables.FACT_ORDERS: [net_quantity, F.sum("revenue").alias("total_revenue")],
    }
    summaries = (
        warehouse.read(table).select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
            *totals.get(table, []),
        )
        for table in TABLES
    )
    return union_by_name(summaries).select(
        "layer",
        "table_name",
        "row_count",
        "current_rows",
        "net_quantity",
        "total_revenue",
    )


def describe_tables(warehouse: Store) -> DataFrame:
    """Return one row per column of each table in ``TABLES``, as resolved by name in the catalog.

    Internal columns used only for delivery lineage or fact table partitioning are excluded.
    """
    return union_by_name(_describe_table(warehouse, table) for table in TABLES)


def _describe_table(warehouse: Store, table: Table) -> DataFrame:
    spark = warehouse.spark
    name = warehouse.identifier(table)
    columns = [
        col
        for col in spark.catalog.listColumns(name)
        if col.name not in _INTERNAL_COLUMNS
    ]
    partition_cols = [column.name for column in columns if column.isPartition]
    partition_positions = {
        name: position for position, name in enumerate(partition_cols, 1)
    }
    column_stats = (
        F.struct(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(column.name).alias("column_name"),
            F.lit(column.dataType).alias("data_type"),
            F.lit(partition_positions.get(column.name))
            .cast("int")
            .alias("partition_position"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(column.name)).alias("null_rows"),
        )
        for column in columns
    )
    return (
        spark.table(name)
        .agg(F.array(*column_stats).alias("rows"))
        .select(F.inline("rows"))
    )
