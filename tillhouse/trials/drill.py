"""Fault injection on real deliveries, to verify that an interrupted build can recover."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import log
from tillhouse.plans.bronze import LoadResult, load_deliveries
from tillhouse.plans.build import StageFailed, build
from tillhouse.plans.stages import STAGES
from tillhouse.sources.feeds import ORDERS, Feed
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """A simulated failure raised to interrupt a build."""


def build_with_injected_failures(warehouse: Warehouse, landing: LandingZone) -> None:
    """Fail a build during the order load and again at the fact stage, then run it to completion.

    Each restart relies only on the state persisted by the previous attempt.
    """
    loader = partial(load_deliveries, landing=landing)
    *upstream_stages, fact_stage = STAGES
    with _suppress_injected_failure():
        build(warehouse, partial(_fail_during_order_load, landing=landing))
    with _suppress_injected_failure():
        build(
            warehouse,
            loader,
            [*upstream_stages, replace(fact_stage, transform=_inject_failure)],
        )
    build(warehouse, loader)


@contextmanager
def _suppress_injected_failure() -> Iterator[None]:
    try:
        yield
    except StageFailed as error:
        if not isinstance(error.__cause__, InjectedFailure):
            raise
        log.info("the drill stopped the build in %s", error.stage)


def _fail_during_order_load(
    warehouse: Warehouse, feed: Feed, landing: LandingZone
) -> LoadResult:
    if feed != ORDERS:
        return load_deliveries(warehouse, feed, landing)
    if landing.has(feed):
        df = landing.rows(feed)
        median = (
            df.select("file_id")
            .distinct()
            .agg(F.percentile_approx("file_id", 0.5))
            .first()
        )
        load_deliveries(
            warehouse, feed, landing, df.where(F.col("file_id") <= F.lit(median[0]))
        )
    raise InjectedFailure


def _inject_failure(*inputs: DataFrame) -> DataFrame:
    raise InjectedFailure
