"""Pipeline stages for silver and gold. Each reads stored tables and writes one output table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.counting import ObservedDataFrame, Counts, log_counts
from tillhouse.operators.sizing import allows_broadcasts, is_clustered
from tillhouse.plans import dimensions, facts, load_index, silver
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT
from tillhouse.plans.order_batch import OrderBatch
from tillhouse.sources import tables
from tillhouse.sources.catalog_warehouse import Store
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Stage:
    """A pipeline stage that builds ``table`` by applying ``transform`` to ``inputs``.

    If the transform only drops rows from its first input, ``removes`` names the metric that counts
    them. If ``row_by_row`` is set, rows keep their partitioning and are written without a shuffle.
    """

    name: str
    transform: Callable[..., DataFrame]
    inputs: tuple[Table, ...]
    table: Table
    removes: str | None = None
    row_by_row: bool = False

    def is_built(self, warehouse: Store) -> bool:
        return warehouse.is_built(self.table, self.inputs)

    def run(self, warehouse: Store) -> Counts:
        """Create or fully overwrite the table, so that reruns are idempotent."""
        source, *other_inputs = (warehouse.read(table) for table in self.inputs)
        transform, clustered = self._transform_for(source)

        def write(df: DataFrame) -> int:
            return warehouse.overwrite(
                self.table, transform(df, *other_inputs), clustered
            )

        return self._reported(write, source)

    def _transform_for(
        self, source: DataFrame
    ) -> tuple[Callable[..., DataFrame], bool]:
        """Return the transform to use for the first input and whether its output is clustered."""
        return self.transform, self.row_by_row

    def _reported(self, write: Callable[[DataFrame], int], source: DataFrame) -> Counts:
        if self.removes is None:
            return log_counts(self.table, rows_written=write(source))
        observed = ObservedDataFrame(source)
        rows_written = write(observed.rows)
        metrics = {self.removes: observed.total - rows_written}
        return log_counts(
            self.table, rows_read=observed.total, **metrics, rows_written=rows_written
        )


class CleaningStage(Stage):
    """A silver stage that overwrites only the partitions it processes, so bronze can expire."""

    def run(
        self, warehouse: Store, start: date | None = None, end: date | None = None
    ) -> Counts:
        """Clean the bronze partitions from ``start`` to ``end`` inclusive, or all by default.

        Within an explicit range, silver partitions missing from bronze are cleared unless they
        predate the oldest bronze partition. Order lines are also deduplicated against all other
        silver partitions.
        """
        (bronze,), table = self.inputs, self.table
        warehouse.recover(table)
        if not (start or end or warehouse.holds(table)):
            return super().run(warehouse)

        raw = warehouse.read(bronze)
        warehouse.prepare(table)
        pending, existing = set(warehouse.partitions(bronze)), set(
            warehouse.partitions(table)
        )
        if start or end:
            min_date = max(
                start or date.min, min((day for day, *_ in pending), default=date.max)
            )
            pending = {
                load
                for load in pending | existing
                if min_date <= load[0] <= (end or date.max)
            }
        raw = raw.where(bronze.within(pending))

        def write(df: DataFrame) -> int:
            if self.row_by_row or existing <= pending:
                transform, clustered = self._transform_for(raw)
                return warehouse.replace(table, transform(df), pending, clustered)
            cleaned = OrderBatch(df).lines_missing_from(
                warehouse.read_outside(table, [*pending])
            )
            return warehouse.replace(table, cleaned, pending)

        return self._reported(write, raw)


class OrderCleaningStage(CleaningStage):
    """The silver orders stage.

    For large inputs that are already clustered by load, it shuffles only possible duplicates.
    """

    def _transform_for(
        self, source: DataFrame
    ) -> tuple[Callable[..., DataFrame], bool]:
        if allows_broadcasts(source.sparkSession) and is_clustered(
            source, self.table.partition_by
        ):
            return silver.clean_orders_in_place, True
        return super()._transform_for(source)


class FactStage(Stage):
    """The fact table stage. It shuffles the lines once, before the transform adds columns."""

    def run(self, warehouse: Store) -> Counts:
        lines, dim_customer, dim_product, dim_date = map(warehouse.read, self.inputs)
        lines, clustered = facts.try_partition_by_invoice_day(
            lines, dim_customer, dim_product
        )
        if clustered:
            fact = self.transform(lines, dim_customer, dim_product, dim_date)
        else:
            partitioned = facts.prepartition_by_day(lines)
            fact = self.transform(
                partitioned.rows, dim_customer, dim_product, dim_date, partitioned
            )
        rows_written = warehouse.overwrite(self.table, fact, clustered=True)
        return log_counts(self.table, rows_written=rows_written)


CLEAN_CUSTOMERS = CleaningStage(
    "clean_customers",
    silver.clean_customers,
    (tables.BRONZE_CUSTOMERS,),
    tables.SILVER_CUSTOMERS,
    removes="rows_removed",
    row_by_row=True,
)
CLEAN_PRODUCTS = CleaningStage(
    "clean_products",
    silver.clean_products,
    (tables.BRONZE_PRODUCTS,),
    tables.SILVER_PRODUCTS,
    removes="rows_removed",
    row_by_row=True,
)
CLEAN_ORDERS = OrderCleaningStage(
    "clean_orders",
    silver.clean_orders,
    (tables.BRONZE_ORDERS,),
    tables.SILVER_ORDERS,
    removes="duplicates_removed",
)
INDEX_LOADS = Stage(
    "index_loads", load_index.entries, (tables.SILVER_ORDERS,), tables.LOAD_INDEX
)
BUILD_DIM_CUSTOMER = Stage(
    "build_dim_customer",
    CUSTOMER.build,
    (tables.SILVER_CUSTOMERS,),
    tables.DIM_CUSTOMER,
)
BUILD_DIM_PRODUCT = Stage(
    "build_dim_product", PRODUCT.build, (tables.SILVER_PRODUCTS,), tables.DIM_PRODUCT
)
BUILD_DIM_DATE = Stage(
    "build_dim_date", dimensions.calendar, (tables.SILVER_ORDERS,), tables.DIM_DATE
)
BUILD_FACT_ORDERS = FactStage(
    "build_fact_orders",
    facts.fact_orders,
    (tables.SILVER_ORDERS, tables.DIM_CUSTOMER, tables.DIM_PRODUCT, tables.DIM_DATE),
    tables.FACT_ORDERS,
)
BUILD_FACT_POINT_IN_TIME = Stage(
    "fact_orders_point_in_time",
    facts.point_in_time_fact,
    (tables.SILVER_ORDERS, tables.DIM_CUSTOMER, tables.DIM_PRODUCT),
    tables.FACT_POINT_IN_TIME,
    removes="lines_left_out",
)
BUILD_REVENUE_BY_DAY = Stage(
    "revenue_by_day",
    facts.revenue_by_day,
    (tables.FACT_ORDERS, tables.DIM_CUSTOMER),
    tables.REVENUE_BY_DAY,
)

# Stages that every build runs after the three bronze loads, in execution order.
STAGES = (
    CLEAN_CUSTOMERS,
    CLEAN_PRODUCTS,
    CLEAN_ORDERS,
    BUILD_DIM_CUSTOMER,
    BUILD_DIM_PRODUCT,
    BUILD_DIM_DATE,
    BUILD_FACT_ORDERS,
)


def get_stage_for_table(table: Table) -> Stage:
    """Return the build stage that writes ``table``."""
    return next(stage for stage in STAGES if stage.table == table)


def resolve_dependencies(target: Stage) -> list[Stage]:
    """Return ``target`` and its upstream stages in build order."""
    required = [target]
    for stage in reversed(STAGES):
        if any(stage.table in downstream.inputs for downstream in required):
            required.insert(0, stage)
    return required


def group_independent_stages(plan: Sequence[Stage]) -> list[list[Stage]]:
    """Split a plan into consecutive groups of stages that don't depend on each other."""
    groups: list[list[Stage]] = []
    for stage in plan:
        if not groups or any(other.table in stage.inputs for other in groups[-1]):
            groups.append([])
        groups[-1].append(stage)
    return groups
