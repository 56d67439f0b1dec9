"""Validation rules for raw rows, and the jobs that apply them.

Zero and negative values, cancellations and unknown customers are valid business events.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.counting import ObservedDataFrame, Counts, log_counts
from tillhouse.functions.parsing import parse_invoice_time, parse_price, parse_quantity
from tillhouse.functions.text import is_blank, is_operational
from tillhouse.operators.frames import union_with_label
from tillhouse.plans import silver
from tillhouse.plans.dimensions import DIMENSIONS
from tillhouse.quality.conflicts import find_conflicting_rows
from tillhouse.scratch import materialise
from tillhouse.sources.feeds import ORDERS, PRODUCTS, Feed
from tillhouse.sources.tables import DAILY_PARTITION_COLUMNS, Table
from tillhouse.sources.warehouse import Warehouse

QUARANTINE_TABLES = {
    ORDERS: Table(
        "quality",
        "quarantined_orders",
        f"{ORDERS.text_schema}, ingestion_hour int, blank_invoice_no boolean, "
        "blank_stock_code boolean, bad_quantity boolean, bad_invoice_date boolean, "
        "ingestion_date date",
        DAILY_PARTITION_COLUMNS,
    ),
    PRODUCTS: Table(
        "quality",
        "quarantined_products",
        f"{PRODUCTS.text_schema}, blank_stock_code boolean, bad_price boolean, "
        "blank_description boolean, operational_description boolean, ingestion_date date",
        DAILY_PARTITION_COLUMNS,
    ),
}
SCORECARD = Table(
    "quality",
    "scorecard",
    "feed string, rule_name string, checked_rows bigint, failed_rows bigint, failed_share double, "
    "ingestion_date date",
    DAILY_PARTITION_COLUMNS,
)


def violation_flags(feed: Feed) -> dict[str, Column]:
    """Map each of a feed's rules to a non-null boolean column that is true on violation."""
    if feed == ORDERS:
        return {
            "blank_invoice_no": is_blank("invoice_no"),
            "blank_stock_code": is_blank("stock_code"),
            "bad_quantity": parse_quantity(F.col("quantity")).isNull(),
            "bad_invoice_date": parse_invoice_time(F.col("invoice_date")).isNull(),
        }
    if feed == PRODUCTS:
        return {
            "blank_stock_code": is_blank("stock_code"),
            "bad_price": parse_price(F.col("unit_price")).isNull(),
            "blank_description": is_blank("description"),
            "operational_description": is_operational("description"),
        }
    return {"blank_customer_id": is_blank("customer_id")}


def violates_any_rule(feed: Feed) -> Column:
    return reduce(or_, violation_flags(feed).values())


def find_invalid_rows(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return raw rows that fail validation, with one flag column per rule."""
    return raw_df.where(violates_any_rule(feed)).withColumns(violation_flags(feed))


def quarantine(warehouse: Warehouse, feed: Feed, raw_df: DataFrame) -> Counts:
    """Write invalid rows to the feed's quarantine table, overwriting the dates checked."""
    table = QUARANTINE_TABLES[feed]
    observed = ObservedDataFrame(raw_df)
    failed_count = warehouse.replace(
        table, find_invalid_rows(feed, observed.rows), table.partitions_of(raw_df)
    )
    return log_counts(table, rows_checked=observed.total, rows_failed=failed_count)


def write_scorecard(
    warehouse: Warehouse, raw_by_feed: Mapping[Feed, DataFrame]
) -> Counts:
    """Write the scorecard for all feeds, overwriting the dates checked."""
    scorecards = {
        feed.name: build_scorecard(feed, raw_df) for feed, raw_df in raw_by_feed.items()
    }
    scores = materialise(union_with_label("feed", scorecards))
    rows_written = warehouse.replace(SCORECARD, scores, SCORECARD.partitions_of(scores))
    return log_counts(SCORECARD, rows_written=rows_written)


def build_scorecard(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Count checked and failed rows per date and rule.

    Feeds that populate a dimension have an additional rule for conflicting snapshot rows.
    """
    daily_counts = raw_df.groupBy("ingestion_date").agg(
        F.count("*").alias("checked_rows"),
        *(
            F.count_if(violated).alias(rule)
            for rule, violated in violation_flags(feed).items()
        ),
    )
    for dimension in DIMENSIONS:
        if dimension.feed == feed:
            conflicts = (
                find_conflicting_rows(dimension, silver.clean(feed, raw_df))
                .groupBy("ingestion_date")
                .agg(F.count("*").alias("conflict"))
            )
            daily_counts = daily_counts.join(
                conflicts, "ingestion_date", "left"
            ).fillna(0)
    return daily_counts.unpivot(
        ["ingestion_date", "checked_rows"], None, "rule_name", "failed_rows"
    ).withColumn("failed_share", F.col("failed_rows") / F.col("checked_rows"))
