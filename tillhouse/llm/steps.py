"""Materialized pipeline steps that survive executor loss and clean up their intermediate files."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators import sizing
from tillhouse.scratch import materialise, scratch_folder, scratch_scope
from tillhouse.session import temporary_settings

_LOW_RESOURCE_CONF = {
    # Without this, unused shuffle files stay on disk until garbage collection triggers cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Tasks process a few megabytes at a time, so larger batches would only waste memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}
_MAX_BROADCAST_BYTES = 32 << 20


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _LOW_RESOURCE_CONF):
        return materialise(rows, folder)


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and add a hint for joining them to the much larger text table.

    The rows are broadcast if their measured size is within the limit and the session allows
    broadcasts. Otherwise a sort-merge join is used, which shuffles the texts.
    """
    with temporary_settings(rows.sparkSession, _LOW_RESOURCE_CONF):
        rows, size_bytes = sizing.materialise_and_measure(rows)
    can_broadcast = (
        size_bytes <= _MAX_BROADCAST_BYTES
        and sizing.broadcast_threshold(rows.sparkSession) >= 0
    )
    return F.broadcast(rows) if can_broadcast else rows.hint("merge")


def stored_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = scratch_folder(rows.sparkSession)
        with scratch_scope():
            return store(step(rows, *args, **kwargs), folder)

    return wrapper
