"""Run the warehouse jobs on an extract in a sandbox, without modifying persistent tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import bronze, build, stages
from tillhouse.plans.stages import Stage
from tillhouse.scratch import materialise
from tillhouse.session import with_small_tasks
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import Feed
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.recording import Recording
from tillhouse.sources.tables import Partition
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import run_in_parallel, parallel_map


class Sandbox:
    """A temporary warehouse that reads the bronze tables for ``feeds`` from an extract."""

    def __init__(self, spark: SparkSession, data_dir: str, *feeds: Feed):
        self.spark = spark
        self.extract = Extract(spark, data_dir)
        self.warehouse = Warehouse.temporary(spark)
        self._feeds = feeds
        for feed in feeds:
            self.warehouse.mount(feed.bronze, self.extract.bronze(feed))

    def build(self, target: Stage) -> DataFrame:
        """Run a stage after its upstream dependencies, and return its output table."""
        self._upstream_of(target, lambda stage: stage.run(self.warehouse))
        target.run(self.warehouse)
        return self.warehouse.read(target.table)

    def supply(self, target: Stage) -> None:
        """Compute a stage's inputs from bronze without writing them as warehouse tables."""
        self._upstream_of(
            target, lambda stage: self.derive(stage, stage.table in target.inputs)
        )

    @with_small_tasks
    def derive(self, stage: Stage, persist: bool = False) -> None:
        """Mount a stage's output as a view or, if ``persist``, as scratch files for reuse."""
        df = stage.transform(*map(self.warehouse.read, stage.inputs))
        self.warehouse.mount(stage.table, materialise(df) if persist else df)

    def _upstream_of(self, target: Stage, action: Callable[[Stage], object]) -> None:
        """Apply ``action`` to the stages upstream of ``target``, processing feeds in parallel."""
        *upstream_stages, _ = stages.resolve_dependencies(target)

        def process_feed(feed: Feed) -> None:
            table = feed.bronze
            for stage in upstream_stages:
                if table in stage.inputs:
                    action(stage)
                    table = stage.table

        parallel_map(self.spark, process_feed, self._feeds)

    def prepare_loading(self) -> LandingZone:
        """Copy bronze into the warehouse and restore the deliveries to a CSV landing zone."""
        restore = Recording.of(self.extract, *self._feeds).restore
        import_jobs = [partial(self._import, feed) for feed in self._feeds]
        landing, *_ = run_in_parallel(self.spark, restore, *import_jobs)
        return landing

    def build_history(self) -> None:
        """Build all ten tables from historical data, without loading the extract's deliveries."""
        parallel_map(self.spark, self._import, self._feeds)
        build.build(self.warehouse, bronze.load_nothing)

    def _import(self, feed: Feed) -> None:
        self.warehouse.unmount(feed.bronze)
        bronze.import_history(self.warehouse, feed, self.extract.bronze(feed))

    def overlay_deliveries(self, feed: Feed) -> list[Partition]:
        """Mount bronze with the extract's deliveries applied and return the replaced partitions."""
        delivered_df = materialise(Recording.of(self.extract, feed).used_rows(feed))
        partitions = feed.bronze.partitions_of(delivered_df)
        unchanged_df = self.extract.bronze(feed).where(~feed.bronze.within(partitions))
        self.warehouse.mount(feed.bronze, unchanged_df.unionByName(delivered_df))
        return partitions
