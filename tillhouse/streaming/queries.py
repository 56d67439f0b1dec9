"""Streaming queries that run on the extract in ``data_dir``.

The input is replayed into a temporary warehouse in ``batches`` increments. The stream stops after
each increment and resumes from its checkpoint for the next. The result is the final output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.defaults import REPLAY_BATCHES
from tillhouse.functions.aggregates import round_money
from tillhouse.plans import build, silver, stages
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.sources import tables
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import FEEDS, ORDERS, PRODUCTS, Feed
from tillhouse.sources.recording import Recording
from tillhouse.sources.tables import HOURLY_PARTITION_COLUMNS, LINE_COLUMNS, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import run_in_parallel
from tillhouse.trials.trial import Sandbox
