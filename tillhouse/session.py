"""Spark session creation and configuration.

These settings do not affect results, so every job also runs on a caller-provided session.
"""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import wraps

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's default timestamp encoding, this one has statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Required for AQE to detect skew with more than 2,000 shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A build compiles several hundred codegen fragments and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

SMALL_SCAN_BYTES = 8 << 20
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": SMALL_SCAN_BYTES,
    "spark.sql.files.openCostInBytes": SMALL_SCAN_BYTES // 32,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * SMALL_SCAN_BYTES,
}
_small_task_ref_counts = threading.Lock()
_small_task_blocks: Counter[SparkSession] = Counter()
_small_task_settings: dict[SparkSession, ExitStack] = {}


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=_SESSION_SETTINGS | (settings or {})).getOrCreate()
    _tune_scans(spark)
    return spark


def _set_if_unset(spark: SparkSession, key: str, value: object) -> None:
    """Set a runtime config value unless it is already set on the session."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, str(value))


@contextmanager
def temporary_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings within a block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that sorts and aggregations fit in memory.

    Spark sizes partitions by compressed bytes, and the feeds are about 30x larger in memory.
    Contexts may overlap across threads. The last one to exit restores the original settings.
    """
    with _small_task_ref_counts:
        if not _small_task_blocks[spark]:
            parse_bytes = (
                spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
            )
            overrides = {
                key: str(max_bytes)
                for key, max_bytes in _SMALL_TASK_BYTES.items()
                if parse_bytes(spark.conf.get(key)) > max_bytes
            }
            _small_task_settings[spark] = ExitStack()
            _small_task_settings[spark].enter_context(
                temporary_settings(spark, overrides)
            )
        _small_task_blocks[spark] += 1
    try:
        yield
    finally:
        with _small_task_ref_counts:
            _small_task_blocks[spark] -= 1
            if not _small_task_blocks[spark]:
                del _small_task_blocks[spark]
                _small_task_settings.pop(spark).close()


def with_small_tasks(job: Callable) -> Callable:
    """Wrap ``job`` in ``small_tasks``. Its first argument must have a ``spark`` attribute."""

    @wraps(job)
    def wrapper(warehouse, *args, **kwargs):
        with small_tasks(warehouse.spark):
            return job(warehouse, *args, **kwargs)

    return wrapper


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _tune_scans(spark: SparkSession) -> None:
    """Tune file scans for highly compressed tables with many unevenly sized partitions.

    Spark bin-packs files into tasks by size plus an open cost. If the open cost is too high, it
    dominates the file sizes, and the largest files all end up in the first task.
    """
    open_cost_kb = 16 if is_local(spark) else 512
    _set_if_unset(spark, "spark.sql.files.openCostInBytes", open_cost_kb * 1024)
    listing_tasks = max(spark.sparkContext.defaultParallelism, 16)
    _set_if_unset(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_tasks
    )
