"""Test physical plan properties that affect performance on large tables."""

import re

import pytest

from tests.helpers import day, get_final_plan, create_raw_df
from tillhouse.analytics import queries as analytics
from tillhouse.plans import facts, silver, stages
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT
from tillhouse.plans.invoice_days import InvoiceDays
from tillhouse.quality import queries as quality
from tillhouse.session import temporary_settings
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import FEEDS, ORDERS, PRODUCTS
from tillhouse.sources.tables import FACT_ORDERS
from tillhouse.trials.trial import Sandbox


@pytest.fixture(scope="module")
def built(spark, awkward_dir):
    sandbox = Sandbox(spark, awkward_dir, *FEEDS)
    sandbox.build(stages.BUILD_FACT_ORDERS)
    return sandbox.warehouse


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_deduplication_uses_one_shuffle_and_no_sort(spark, awkward_dir):
    plan = get_final_plan(
        silver.clean_orders(Extract(spark, awkward_dir).bronze(ORDERS))
    )
    assert count_shuffles(plan) == 1
    assert "partial_min" in plan and "Sort" not in plan


def test_scd2_build_scans_snapshots_once_and_aggregates_before_shuffle(built):
    plan = get_final_plan(PRODUCT.build(built.read(PRODUCTS.silver)))
    assert plan.count("FileScan") == 1
    assert "partial_bit_or" in plan.rpartition("Exchange")[2]


def test_small_dimensions_are_broadcast_without_shuffling_orders(built):
    stage = stages.BUILD_FACT_ORDERS
    plan = get_final_plan(stage.transform(*map(built.read, stage.inputs)))
    assert plan.count("BroadcastHashJoin") == 3
    assert count_shuffles(plan) == 0


def test_revenue_by_country_reads_two_fact_columns_and_only_current_customers(
    spark, built
):
    plan = get_final_plan(analytics.revenue_by_country(spark, built.root))
    assert "ReadSchema: struct<customer_id:string,revenue:double>" in plan
    assert "EqualTo(is_current,true)" in plan


def get_salted_join_scans(spark, df) -> list[tuple[str, set[str]]]:
    """Assert that the plan uses salting, and return each scan's pushed filters and columns."""
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(df)
    assert "_salt" in plan
    scans = re.findall(r"PushedFilters: \[([^]]*)\], ReadSchema: struct<([^>]*)>", plan)
    return [(filters, set(re.findall(r"(\w+):", schema))) for filters, schema in scans]


def test_salted_joins_preserve_column_pruning(spark, no_broadcasts, awkward_dir, built):
    scans = get_salted_join_scans(
        spark, analytics.revenue_by_country(spark, awkward_dir)
    )
    scanned_columns = [columns for _, columns in scans if "quantity" in columns]
    assert scanned_columns == [{"invoice_no", "stock_code", "quantity", "customer_id"}]

    joined_df = facts.with_current_country(
        built.read(FACT_ORDERS), built.read(CUSTOMER.table)
    )
    scans = get_salted_join_scans(
        spark, joined_df.groupBy("country", "date_key").sum("quantity")
    )
    assert {"quantity", "customer_id", "date_key"} in [columns for _, columns in scans]

    scans = get_salted_join_scans(
        spark, quality.layer_reconciliation(spark, awkward_dir)
    )
    assert not any("quantity" in columns for _, columns in scans)


def test_salted_joins_preserve_predicate_pushdown(spark, no_broadcasts, awkward_dir):
    scans = get_salted_join_scans(spark, analytics.customer_value(spark, awkward_dir))
    (filters,) = (filters for filters, columns in scans if "quantity" in columns)
    assert "GreaterThan(quantity,0)" in filters and "is_cancellation" in filters


def test_top_countries_query_avoids_full_sort(spark, built):
    plan = get_final_plan(analytics.top_countries_by_customers(spark, built.root))
    assert "TakeOrderedAndProject" in plan


def test_invoice_days_filter_uses_partition_pruning_and_predicate_pushdown(built):
    days = InvoiceDays((day(32),))
    plan = get_final_plan(days.lines_in(built.read(FACT_ORDERS)))
    assert re.search(r"PartitionFilters: \[[^]]*202402", plan)
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(invoice_date", plan)


def test_invoice_date_filter_does_not_reparse_timestamp(spark):
    raw_df = create_raw_df(
        spark, ORDERS, [("1", "K1", "1", "1/1/2024 9:00", "7", day(1), 9)]
    )
    plan = get_final_plan(
        silver.typed_orders(raw_df).where("year(invoice_date) BETWEEN 2020 AND 2030")
    )
    assert plan.count("RLIKE(invoice_date") == 1
