"""Job metrics, collected during execution to avoid a second pass over the data."""

import logging
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger("tillhouse")

Counts = dict[str, int]


class ObservedDataFrame:
    """Collects DataFrame metrics. Run an action on ``rows``, then read ``total`` or ``figures``."""

    def __init__(self, rows: DataFrame, **aggregates: Column):
        aggregates["total"] = F.count("*")
        self._source = rows
        self._aggregates = [value.alias(name) for name, value in aggregates.items()]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._aggregates)

    @cached_property
    def figures(self) -> dict[str, Any]:
        try:
            metrics = self._observation.get
        except Py4JJavaError:
            metrics = {}
        # Spark prunes the observation when a downstream step is empty, so recompute if needed.
        return metrics or self._source.agg(*self._aggregates).first().asDict()

    @property
    def total(self) -> int:
        return self.figures["total"]


def log_counts(label: object, **counts: int) -> Counts:
    """Log and return the counts of a finished job."""
    log.info(
        "%s: %s", label, ", ".join(f"{name}={count}" for name, count in counts.items())
    )
    return counts
