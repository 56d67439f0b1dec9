"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They are written as Parquet, so they outlive any executor, and the planner knows their true size.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.files import ManagedFolder
from tillhouse.session import is_local

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_open_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running jobs don't leak them."""
    with ExitStack() as scope:
        scope.callback(_open_scope.reset, _open_scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], None]) -> bool:
    """Run ``callback`` when the active ``scratch_scope`` exits. Return False if none is active."""
    scope = _open_scope.get()
    if scope is not None:
        scope.callback(callback)
    return scope is not None


def scratch_folder(spark: SparkSession) -> str:
    """Return a new directory, deleted when its ``scratch_scope`` (or, if none, Spark) exits."""
    folder = ManagedFolder(spark, _shared_root(spark))
    if not register_cleanup(folder.remove):
        folder.remove_at_exit()
    return folder.path


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back to truncate its lineage.

    Uses a new scratch directory unless an unused ``folder`` is provided.
    """
    spark = df.sparkSession
    path = f"{folder or scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
