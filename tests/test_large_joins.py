"""Test that joins too large to broadcast avoid shuffling most rows. All data is synthetic."""

from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from tests.helpers import assert_same_rows, day, create_raw_df
from tillhouse.operators import sieve
from tillhouse.plans import bronze, facts, silver, stages
from tillhouse.plans.dimensions import CUSTOMER
from tillhouse.session import temporary_settings
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.tables import FACT_ORDERS, Table
from tillhouse.sources.warehouse import Warehouse

ORDER_ROWS = [
    (str(n % 20), f"K{n // 20}", "1", f"1/{n % 2 + 1}/2024 9:00", str(n % 4), day(2), 9)
    for n in range(80)
] + [(None, "K1", None, None, None, day(2), 9), ("5", None, "1", None, "1", day(2), 9)]
PRODUCT_ROWS = [(f"K{n}", "MUG", "1", day(1)) for n in range(3)]
CUSTOMER_ROWS = [(str(n), "Peru", day(1)) for n in range(3)]


@pytest.fixture
def tiny_broadcasts(spark) -> Iterator[None]:
    """Keep broadcast joins enabled, but set a threshold that every table exceeds."""
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        yield


@pytest.fixture
def built(spark, warehouse):
    for feed, rows in {
        CUSTOMERS: CUSTOMER_ROWS,
        PRODUCTS: PRODUCT_ROWS,
        ORDERS: ORDER_ROWS,
    }.items():
        warehouse.mount(feed.bronze, create_raw_df(spark, feed, rows))
    for stage in stages.STAGES:
        stage.run(warehouse)
    return warehouse


@pytest.fixture
def plans(monkeypatch) -> dict[Table, list[str]]:
    """Capture the shuffle subplans of the most recent write to each table."""
    plans_by_table, original_writer = {}, Table.writer

    def writer_spy(table: Table, df: DataFrame):
        plans_by_table[table] = get_shuffle_subplans(df)
        return original_writer(table, df)

    monkeypatch.setattr(Table, "writer", writer_spy)
    return plans_by_table


def get_shuffle_subplans(df: DataFrame) -> list[str]:
    """Return the physical subplan rooted at each shuffle exchange of ``df``."""
    subplans = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        if node.nodeName() == "Exchange":
            subplans.append(node.toString())
        children = node.children()
        stack += map(children.apply, range(children.size()))
    return subplans


@pytest.mark.parametrize(("most_words", "most_passing"), [(2**21, 3_300), (8, 30_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, tiny_broadcasts, monkeypatch, most_words, most_passing
):
    monkeypatch.setattr(sieve, "_MOST_WORDS", most_words)
    df = spark.range(30_000)
    keys_df = spark.range(0, 30_000, 10)
    candidates_df, rejected_df = sieve.BloomFilter(keys_df).split(df)
    assert candidates_df.count() == 30_000 - rejected_df.count() <= most_passing
    assert_same_rows(sieve.filter_by_keys(df, keys_df, ["id"]), keys_df)


def test_revenue_is_aggregated_before_customer_join_shuffle(built, tiny_broadcasts):
    revenue_df = facts.revenue_by_day(
        built.read(FACT_ORDERS), built.read(CUSTOMER.table)
    )
    assert all(
        "partial_sum" in plan
        for plan in get_shuffle_subplans(revenue_df)
        if "fact_orders" in plan
    )
    assert_same_rows(
        revenue_df,
        [
            (day(1), "Peru", 30, 30.0),
            (day(2), "Peru", 15, 15.0),
            (day(2), "Unknown", 15, 15.0),
        ],
    )


def generate_raw_orders(spark, hour: str) -> DataFrame:
    """Generate raw orders in four partitions.

    Every 100th row repeats one of 50 order lines, in one of two string formats.
    """
    ids_df = spark.range(0, 120_000, numPartitions=4)
    return ids_df.selectExpr(
        "id", "if(id % 100 = 0, id % 5000, id) AS line"
    ).selectExpr(
        "concat(nullif(line div 5, 0), if(id > 70000, ' ', '')) AS invoice_no",
        "concat(if(id > 70000, ' k', 'K'), line % 5) AS stock_code",
        "if(id > 70000, '+1', '1') AS quantity",
        "if(id > 70000, '01/01/2024 09:00', '1/1/2024 9:00') AS invoice_date",
        "if(id = 115000, '8', '7') AS customer_id",
        "DATE '2024-01-01' AS ingestion_date",
        f"int({hour}) AS ingestion_hour",
    )


@pytest.mark.parametrize(("hour", "shuffles"), [("id div 10000", 0), ("id % 12", 1)])
def test_import_history_shuffles_only_when_loads_are_interleaved(
    spark, warehouse, plans, tiny_broadcasts, hour, shuffles
):
    raw_df = generate_raw_orders(spark, hour)
    assert bronze.import_history(warehouse, ORDERS, raw_df) == {
        "rows_imported": 120_000
    }
    assert len(plans[ORDERS.bronze]) == shuffles
    bronze_df = warehouse.read(ORDERS.bronze)
    assert len(bronze_df.inputFiles()) == 12
    assert raw_df.exceptAll(bronze_df.select(*raw_df.columns)).isEmpty()


def test_large_dimension_joins_do_not_reshuffle_orders(
    built, plans, tiny_broadcasts, tmp_path
):
    stage = stages.BUILD_FACT_ORDERS
    new_warehouse = Warehouse(built.spark, str(tmp_path / "other"))
    for table in stage.inputs:
        new_warehouse.mount(table, built.read(table))
    assert stage.run(new_warehouse) == {"rows_written": 61}
    (plan,) = (plan for plan in plans[FACT_ORDERS] if "is_cancellation" in plan)
    assert "product_key" not in plan and "customer_key" not in plan
    assert_same_rows(new_warehouse.read(FACT_ORDERS), built.read(FACT_ORDERS))


def test_clean_orders_shuffles_only_candidate_duplicates(
    spark, warehouse, plans, tiny_broadcasts, monkeypatch
):
    raw_df = generate_raw_orders(spark, "11 - id div 10000")
    expected_df = silver.clean_orders(raw_df).select(*ORDERS.silver.columns)
    candidate_counts = []
    original_first_copies = silver.first_copies

    def first_copies_spy(typed_df):
        candidate_counts.append(typed_df.count())
        return original_first_copies(typed_df)

    monkeypatch.setattr(silver, "first_copies", first_copies_spy)
    warehouse.mount(ORDERS.bronze, raw_df)
    expected_counts = {
        "rows_read": 120_000,
        "duplicates_removed": 1_149,
        "rows_written": 118_851,
    }
    for _ in range(2):
        assert stages.CLEAN_ORDERS.run(warehouse) == expected_counts
        assert 1_200 <= candidate_counts.pop() < 2_400
        assert not any("Union" in plan for plan in plans[ORDERS.silver])
        assert expected_df.exceptAll(warehouse.read(ORDERS.silver)).isEmpty()
