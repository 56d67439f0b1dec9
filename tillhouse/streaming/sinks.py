"""Idempotent sinks, needed because Spark replays a micro-batch after a failure.

An order line may be redelivered weeks later or have no date, so no watermark could safely evict it
from a state store. Deduplication state is therefore kept in tables. Each batch reads only the state
for its own invoice dates, and shuffles only the lines of its own invoices.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import log_counts
from tillhouse.functions.dates import date_key, utc_day
from tillhouse.plans.facts import invoice_month
from tillhouse.plans.order_batch import OrderBatch
from tillhouse.scratch import materialise
from tillhouse.sources.feeds import Feed
from tillhouse.sources.tables import (
    DAILY_PARTITION_COLUMNS,
    FACT_ORDERS,
    LINE_SCHEMA,
    Table,
)
from tillhouse.sources.warehouse import Warehouse

_SEEN_SCHEMA = (
    f"{LINE_SCHEMA}, ingestion_date date, ingestion_hour int, batch_id bigint, date_key int, "
    "invoice_month int"
)


class UnsupportedCorrectionError(RuntimeError):
    """An append-only stream received a correction to data it has already processed."""


def reject_corrections(
    warehouse: Warehouse,
    stream_name: str,
    feed: Feed,
    batch_df: DataFrame,
    batch_id: int,
) -> None:
    """Record the batch's loads, failing if one replaces a processed load or backfills a snapshot.

    A load may span batches, so its versions are identified by the ``write_id`` of their files. A
    snapshot is delivered in full, so it must appear in only one batch.
    """
    is_daily = feed.stamps == DAILY_PARTITION_COLUMNS
    if not is_daily and "write_id" not in batch_df.columns:
        return
    state_table = Table(
        "state", f"loads_of_{stream_name}", "load string, origin string"
    )
    origin = F.lit(str(batch_id)) if is_daily else F.col("write_id")
    seen_loads = warehouse.read_for_update(state_table)
    batch_loads = batch_df.select(
        F.expr(feed.bronze.partition_label), origin
    ).distinct()
    new_loads = materialise(batch_loads.toDF(*seen_loads.columns).subtract(seen_loads))
    if is_daily:
        conflicts = new_loads.where(
            F.col("load") <= seen_loads.select(F.max("load")).scalar()
        )
    else:
        conflicts = new_loads.join(seen_loads, "load", "left_semi")
    if conflict := conflicts.first():
        raise UnsupportedCorrectionError(
            f"{feed.name} of {conflict.load} changed after the stream {stream_name} had passed it; "
            "use update or the whole-warehouse stream, which restate the past"
        )
    warehouse.rewrite(state_table, seen_loads.union(new_loads).hint("rebalance"))


def deduplicate_across_batches(
    warehouse: Warehouse, stream_name: str, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the cleaned order lines not seen in any earlier batch. Idempotent on replay."""
    orders = OrderBatch(batch_df)
    state_table = replace(
        FACT_ORDERS, layer="state", name=f"seen_by_{stream_name}", schema=_SEEN_SCHEMA
    )
    new_lines = orders.lines_missing_from(
        warehouse.read_for_update(state_table)
    ).withColumns(
        {
            "batch_id": F.lit(batch_id),
            "date_key": date_key(utc_day("invoice_date")),
            "invoice_month": invoice_month(),
        }
    )
    log_counts(state_table, lines_added=warehouse.append(state_table, new_lines))
    return orders.days.lines_in(warehouse.read(state_table)).where(
        F.col("batch_id") == batch_id
    )


def update_running_totals(
    warehouse: Warehouse,
    table: Table,
    key_columns: Sequence[str],
    amounts: DataFrame,
    batch_id: int,
) -> None:
    """Add a batch's amounts to a table of running totals, unless the batch was already applied.

    Each total stores the ``batch_id`` that last updated it. Rewriting the whole table is cheap
    because its size grows with the date range, not with the number of order lines.
    """
    totals = warehouse.read_for_update(table)
    if not totals.where(F.col("batch_id") >= batch_id).isEmpty():
        return
    sums = (
        F.sum(column).alias(column)
        for column in amounts.columns
        if column not in key_columns
    )
    updated_totals = (
        totals.unionByName(amounts.withColumn("batch_id", F.lit(batch_id)))
        .groupBy(*key_columns)
        .agg(*sums, F.max("batch_id").alias("batch_id"))
    )
    log_counts(table, totals=warehouse.rewrite(table, updated_totals))
