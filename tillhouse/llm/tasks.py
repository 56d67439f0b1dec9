"""Helpers for the code that runs inside tasks, on Arrow batches and NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python holds about this much of a task's input or output at a time, or else a single row.
_SLICE_BYTES = 4 << 20
_SLICE_ROWS = 2048


def map_partitions(
    rows: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream the rows of each partition through ``function``, which takes and yields tuples."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_pylist() for column in part.columns]
            for part in slice_batches(batches)
        )
        return _to_record_batches(
            function(row for part in columns for row in zip(*part)), fields
        )

    return rows.mapInArrow(run, schema)


def map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Call ``function`` with the values of each row. It yields any number of result rows."""
    return map_partitions(
        rows, lambda part: chain.from_iterable(starmap(function, part)), schema
    )


def _to_record_batches(
    rows: Iterable[tuple], fields: pa.Schema
) -> Iterator[pa.RecordBatch]:
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += sum(len(value) for value in row if hasattr(value, "__len__"))
        if size >= _SLICE_BYTES or len(pending) >= _SLICE_ROWS:
            yield pa.record_batch(list(zip(*pending)), schema=fields)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema=fields)


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a few megabytes."""
    for batch in batches:
        step = max(1, batch.num_rows * _SLICE_BYTES // max(batch.nbytes, 1))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def get_buffer_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buffer behind a binary array, and the offsets at which its values start and end."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[: bounds[-1]], bounds


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """``arange(start, start + count)`` for all starts and counts, one after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask
