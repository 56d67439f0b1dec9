"""Run independent Spark jobs concurrently, so that small jobs don't leave cores idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run jobs concurrently and return their results. Errors are raised after all jobs finish."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> dict[Item, Result]:
    """Run ``job`` on all items concurrently and return the results keyed by item."""
    results = run_in_parallel(spark, *(partial(job, item) for item in items))
    return dict(zip(items, results, strict=True))
