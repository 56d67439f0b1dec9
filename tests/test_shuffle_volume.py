"""Builds and updates minimise shuffle volume and storage size. Uses synthetic orders."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.helpers import day, create_raw_df
from tillhouse.plans import silver, stages
from tillhouse.sources.catalog_warehouse import CatalogWarehouse
from tillhouse.sources.feeds import CUSTOMERS, ORDERS, PRODUCTS
from tillhouse.sources.tables import FACT_ORDERS, Table

ORDER_ROWS = [
    (str(n % 20), f"K{n // 20}", "1", "1/1/2024 9:00", "7", day(1), 9)
    for n in range(60)
]
PRODUCT_ROWS = [(f"K{number}", "MUG", "1", day(1)) for number in range(3)]


@pytest.fixture
def supplied(spark, warehouse):
    """Return a warehouse with all of the fact table's upstream tables populated."""
    for feed, rows in {
        CUSTOMERS: [("7", "Peru", day(1))],
        PRODUCTS: PRODUCT_ROWS,
        ORDERS: ORDER_ROWS,
    }.items():
        warehouse.mount(feed.bronze, create_raw_df(spark, feed, rows))
    for stage in stages.STAGES[:-1]:
        stage.run(warehouse)
    return warehouse


@pytest.fixture
def written(monkeypatch) -> dict[Table, DataFrame]:
    """Capture the last DataFrame passed to each table's writer."""
    captured, original_writer = {}, Table.writer

    def capture_write(table: Table, df: DataFrame):
        captured[table] = df
        return original_writer(table, df)

    monkeypatch.setattr(Table, "writer", capture_write)
    return captured


def get_layout_shuffle_subplans(df: DataFrame) -> list[str]:
    """Return the ``RebalancePartitions`` subplans that shuffle ``df`` into a table's layout."""
    subplans = []
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "RebalancePartitions":
            subplans.append(node.toString())
        children = node.children()
        stack += map(children.apply, range(children.size()))
    return subplans


def test_lines_are_rebalanced_before_order_key_is_added(supplied, written):
    assert stages.BUILD_FACT_ORDERS.run(supplied) == {"rows_written": len(ORDER_ROWS)}
    (plan,) = get_layout_shuffle_subplans(written[FACT_ORDERS])
    assert "order_key" not in plan


def test_files_are_zstd_compressed_and_sorted_by_invoice(supplied):
    stages.BUILD_FACT_ORDERS.run(supplied)
    for table in (ORDERS.silver, FACT_ORDERS):
        (path,) = Path(supplied.location(table).removeprefix("file:")).rglob(
            "*.parquet"
        )
        assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
        invoices = pq.ParquetFile(path).read()["invoice_no"].to_pylist()
        assert invoices == sorted(invoices)


def test_catalog_parquet_tables_are_zstd_compressed(spark, tmp_path):
    catalog = CatalogWarehouse(
        spark, namespaces={"silver": "compressed"}, location=str(tmp_path)
    )
    catalog.overwrite(
        Table("silver", "numbers", "id bigint"), spark.range(0, 9, numPartitions=1)
    )
    (path,) = tmp_path.rglob("*.parquet")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
    spark.sql("DROP NAMESPACE compressed CASCADE")
