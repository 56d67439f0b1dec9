"""DataFrame size estimation and size-based execution decisions."""

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tillhouse.counting import ObservedDataFrame
from tillhouse.scratch import materialise
from tillhouse.session import SMALL_SCAN_BYTES, small_tasks

_BYTES_PER_FIELD = 8
_MIN_ROWS_PER_FILE = 100_000


def broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def allows_broadcasts(spark: SparkSession) -> bool:
    return broadcast_threshold(spark) >= 0


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the target number of shuffle partitions, at least the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which assumes filters and aggregates remove no rows."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the file-based size estimate of ``df`` is within the broadcast threshold."""
    return estimated_bytes(df) <= broadcast_threshold(df.sparkSession)


def is_clustered(df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Return whether ``df`` is large and writing it without a shuffle yields few or large files."""
    # The planner only knows the size of a partitioned table when a partition filter is applied.
    if is_broadcastable(df.where(F.isnotnull(partition_by[0]))):
        return False
    partition = F.struct(*partition_by).alias("partition")
    layout = df.select(F.spark_partition_id().alias("task"), partition)
    metrics = F.sum("count"), F.count("*"), F.count_distinct("partition")
    with small_tasks(df.sparkSession):
        num_rows, num_files, num_partitions = (
            layout.groupBy(*layout.columns).count().agg(*metrics).first()
        )
    max_large_files = (num_rows or 0) // _MIN_ROWS_PER_FILE
    return max_large_files > 0 and num_files <= 2 * num_partitions + max_large_files


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = F.lit(_BYTES_PER_FIELD * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType) or not isinstance(
            data_type, AtomicType
        ):
            row_bytes += F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
    return F.sum(row_bytes)


def measure_bytes(df: DataFrame) -> int:
    """Return the uncompressed size of ``df`` in bytes."""
    return df.agg(_total_bytes(df)).first()[0] or 0


def materialise_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialise ``df`` and measure its uncompressed size in bytes in the same pass."""
    observed = ObservedDataFrame(df, size=_total_bytes(df))
    return materialise(observed.rows), observed.figures["size"] or 0


def materialise_if_expensive(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for repeated reads, unless it is cheap to recompute."""
    return df if is_broadcastable(df) else materialise(df)


def in_small_tasks(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a transformation to run eagerly in ``small_tasks`` unless its input fits in one task."""

    @wraps(step)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        if estimated_bytes(df) <= SMALL_SCAN_BYTES:
            return step(df, *args, **kwargs)
        with small_tasks(df.sparkSession):
            return materialise(step(df, *args, **kwargs))

    return wrapper
