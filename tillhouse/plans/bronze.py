"""Bronze layer: raw CSV rows stored as delivered, tagged with their snapshot or load partition."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import Counts, log, log_counts
from tillhouse.functions.lists import isin_sql
from tillhouse.operators.sizing import is_clustered
from tillhouse.sources.catalog_warehouse import Store
from tillhouse.sources.feeds import Feed
from tillhouse.sources.landing import CSV_OPTIONS, LandingZone, with_status
from tillhouse.sources.tables import Partition


@dataclass(frozen=True)
class LoadResult:
    """The bronze partitions a load overwrote, and the counts it reported."""

    partitions: list[Partition] = field(default_factory=list)
    counts: Counts = field(default_factory=dict)


Loader = Callable[[Store, Feed], LoadResult]


def load_deliveries(
    warehouse: Store, feed: Feed, landing: LandingZone, batch: DataFrame | None = None
) -> LoadResult:
    """Load new deliveries into bronze, overwriting only their partitions.

    Every delivery is recorded in the delivery log, even if rejected. The log is written last so
    that an interrupted load is retried. Streaming callers pass their micro-batch of CSV rows as
    ``batch``. Only its deliveries are then loaded, each in full even if the batch ends mid-file.
    """
    warehouse.prepare(feed.bronze)
    new_ids = _find_unlogged_file_ids(warehouse, feed, landing)
    if not new_ids:
        return LoadResult(
            counts=log_counts(feed.bronze, files_used=0, files_refused=0, rows_read=0)
        )

    classified = _classify_new_deliveries(
        warehouse, feed, landing, new_ids, batch
    ).toArrow()
    accepted = [
        delivery for delivery in classified.to_pylist() if delivery["status"] == "used"
    ]
    rejected = [
        delivery
        for delivery in classified.to_pylist()
        if delivery["status"] == "refused"
    ]
    for delivery in rejected:
        log.warning(
            "refused file %d: its header is not %s", delivery["file_id"], feed.header
        )

    partitions = sorted(
        tuple(delivery[column] for column in feed.stamps) for delivery in accepted
    )
    rows_read = 0
    if accepted:
        df = landing.rows(feed)
        is_accepted = isin_sql(
            "file_id", (delivery["file_id"] for delivery in accepted)
        )
        rows_read = warehouse.replace(
            feed.bronze, df.where(is_accepted), partitions, clustered=True
        )
    warehouse.append(
        feed.delivery_log, warehouse.spark.createDataFrame(classified).hint("rebalance")
    )
    return LoadResult(
        partitions,
        log_counts(
            feed.bronze,
            files_used=len(accepted),
            files_refused=len(rejected),
            rows_read=rows_read,
        ),
    )


def _find_unlogged_file_ids(
    warehouse: Store, feed: Feed, landing: LandingZone
) -> list[int]:
    if not landing.has(feed):
        return []
    logged = warehouse.read_for_update(feed.delivery_log)
    return _collect_file_ids(
        landing.file_ids(feed).join(logged, "file_id", "left_anti")
    )


def _classify_new_deliveries(
    warehouse: Store,
    feed: Feed,
    landing: LandingZone,
    new_ids: list[int],
    batch: DataFrame | None,
) -> DataFrame:
    """Return each new delivery with its status, evaluated against new and logged deliveries."""
    incoming = landing.inspect(feed, new_ids)
    if batch is not None:
        is_loadable = F.col("right_header") & (F.col("data_lines") > 0)
        incoming = incoming.where(
            isin_sql("file_id", _collect_file_ids(batch)) | ~is_loadable
        )
    logged = warehouse.read_for_update(feed.delivery_log).drop("status")
    return with_status(incoming.unionByName(logged)).where(isin_sql("file_id", new_ids))


def _collect_file_ids(df: DataFrame) -> list[int]:
    """Collect one ID per pending delivery; the result is smaller than Spark's own file listing."""
    return [row.file_id for row in df.select("file_id").distinct().collect()]


def load_snapshot_file(
    warehouse: Store, feed: Feed, folder: str, day: date, hour: int = 0
) -> LoadResult:
    """Load ``<folder>/<feed>.csv`` as the snapshot for ``day``, or the load for that ``hour``.

    A header mismatch fails the job and leaves the table unchanged.
    """
    path = f"{folder}/{feed.name}.csv"
    if warehouse.spark.read.text(path).first() != (feed.header,):
        raise ValueError(f"refused {path}: its header is not {feed.header}")
    partition_spec = dict(zip(feed.stamps, (day, hour)))
    df = warehouse.spark.read.schema(feed.text_schema).options(**CSV_OPTIONS).csv(path)
    df = _with_null_file_id(
        df.withColumns({name: F.lit(partition_spec[name]) for name in partition_spec})
    )
    partitions = [tuple(partition_spec.values())]
    rows_read = warehouse.replace(feed.bronze, df, partitions, clustered=True)
    return LoadResult(partitions, log_counts(feed.bronze, rows_read=rows_read))


def load_nothing(warehouse: Store, feed: Feed) -> LoadResult:
    """Leave bronze unchanged, for builds that only derive the downstream layers."""
    return LoadResult(counts=log_counts(feed.bronze, rows_read=0))


def import_history(warehouse: Store, feed: Feed, raw_df: DataFrame) -> Counts:
    """Import externally loaded rows with partition values set, overwriting only those partitions.

    Large inputs are shuffled only if their files are not already clustered by partition.
    """
    table = feed.bronze
    df = _with_null_file_id(raw_df)
    warehouse.recover(table)
    clustered = is_clustered(raw_df, table.partition_by)
    if warehouse.holds(table):
        rows_imported = warehouse.replace(
            table, df, table.partitions_of(raw_df), clustered
        )
    else:
        rows_imported = warehouse.overwrite(table, df, clustered)
    return log_counts(table, rows_imported=rows_imported)


def _with_null_file_id(df: DataFrame) -> DataFrame:
    return df.withColumn("file_id", F.lit(None).cast("bigint"))
