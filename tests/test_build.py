"""Test end-to-end builds: failure handling, resuming and incremental updates."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.extracts import write_landing_file
from tests.helpers import (
    assert_matches_spec,
    assert_same_rows,
    list_data_files,
    day,
    with_runtime_failure,
    run_spec,
)
from tillhouse.plans import bronze, build, queries, stages
from tillhouse.quality import audits
from tillhouse.sources import tables
from tillhouse.sources.catalog_warehouse import LAYERS, CatalogWarehouse
from tillhouse.sources.extract import Extract
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from tillhouse.sources.landing import LandingZone
from tillhouse.sources.recording import Recording
from tillhouse.sources.warehouse import TableNotReady


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, CUSTOMERS, 1, ["7,Peru"], day(1))
    write_landing_file(landing_dir, PRODUCTS, 2, ["MUG,MUG,2", "VASE,VASE,5"], day(1))
    write_landing_file(landing_dir, ORDERS, 3, ["1,MUG,1,11/5/2023 9:00,7"], day(1), 9)
    write_landing_file(
        landing_dir, ORDERS, 4, ["2,VASE,1,12/5/2023 9:00,7"], day(1), 10
    )
    write_landing_file(landing_dir, ORDERS, 5, ["3,MUG,1,1/1/2024 9:00,7"], day(1), 11)
    return landing_dir


@pytest.fixture
def load(spark, landing):
    return partial(bronze.load_deliveries, landing=LandingZone(spark, str(landing)))


def read_revenues(warehouse):
    return warehouse.read(tables.FACT_ORDERS).select("invoice_no", "revenue")


def test_build_stops_on_failure_and_resumes_remaining_stages(warehouse, load):
    original_stage = stages.BUILD_DIM_PRODUCT
    failing_stage = replace(
        original_stage,
        transform=lambda df: with_runtime_failure(original_stage.transform(df)),
    )
    plan = [
        failing_stage if stage == original_stage else stage for stage in stages.STAGES
    ]

    with pytest.raises(build.StageFailed, match="build_dim_product"):
        build.build(warehouse, load, plan)
    with pytest.raises(TableNotReady, match="half written"):
        warehouse.read(tables.DIM_PRODUCT)
    assert not warehouse.holds(tables.FACT_ORDERS)

    resumed_stages = [
        name for name in build.build(warehouse, load) if not name.startswith("ingest")
    ]
    assert resumed_stages == ["build_dim_product", "build_fact_orders"]
    assert_same_rows(read_revenues(warehouse), [("1", 2.0), ("2", 5.0), ("3", 2.0)])

    files_before = list_data_files(warehouse.root)
    build.build(warehouse, load)
    build.update(warehouse, load)
    assert list_data_files(warehouse.root) == files_before


def test_update_rewrites_only_changed_partitions(warehouse, landing, load):
    build.update(warehouse, load)
    files_before = list_data_files(warehouse.root)
    write_landing_file(landing, PRODUCTS, 6, ["MUG,MUG,2", "VASE,VASE,4"], day(2))
    write_landing_file(landing, ORDERS, 7, ["1,mug,1,11/5/2023 9:00,7"], day(1), 11)

    build.update(warehouse, load)

    assert_same_rows(read_revenues(warehouse), [("1", 2.0), ("2", 4.0)])
    date_keys_df = warehouse.read(tables.DIM_DATE).select("date_key")
    assert_same_rows(date_keys_df, [(20231105,), (20231205,)])
    assert {
        file.rpartition("/")[0]
        for file in files_before - list_data_files(warehouse.root)
    } == {
        "bronze/orders/ingestion_date=2024-01-01/ingestion_hour=11",
        "silver/orders/ingestion_date=2024-01-01/ingestion_hour=11",
        "gold/dim_product",
        "gold/dim_date",
        "gold/fact_orders/invoice_month=202312",
        "gold/fact_orders/invoice_month=202401",
    }


def test_hourly_update_prunes_unrelated_partitions(warehouse, landing, load):
    write_landing_file(landing, ORDERS, 6, ["4,MUG,1,undated,7"], day(1), 12)
    build.build(warehouse, load)
    root = Path(warehouse.root.removeprefix("file:"))
    unrelated_files = [
        *root.glob("bronze/orders/*/*/*.parquet"),
        *(
            path
            for path in root.glob("silver/orders/*/*/*.parquet")
            if "hour=11" not in str(path)
        ),
        *root.glob("gold/fact_orders/invoice_month=2023*/*.parquet"),
    ]
    original_contents = {path: path.read_bytes() for path in unrelated_files}
    assert len(original_contents) == 9
    # Deliberately corrupt these files so that the job fails if it opens any of them.
    for path in original_contents:
        path.write_bytes(b"not Parquet")
    lines = [
        "3,MUG,1,1/1/2024 9:00,7",
        "5,VASE,2,1/1/2024 12:00,7",
        "6,MUG,3,undated,7",
    ]
    write_landing_file(landing, ORDERS, 7, lines, day(1), 13)

    build.update(warehouse, load)

    for path, content in original_contents.items():
        path.write_bytes(content)
    expected = [("1", 2.0), ("2", 5.0), ("3", 2.0), ("4", 2.0), ("5", 10.0), ("6", 6.0)]
    assert_same_rows(read_revenues(warehouse), expected)


def test_catalog_build_uses_configured_format_and_preserves_data_on_failure(
    spark, tmp_path, landing, load
):
    namespaces = {layer: f"shop_{layer}" for layer in LAYERS}
    warehouse = CatalogWarehouse(spark, None, namespaces, "orc", str(tmp_path / "lake"))
    build.build(warehouse, load)
    assert all(
        file.endswith(".orc")
        for file in spark.table("shop_gold.fact_orders").inputFiles()
    )

    for table in (tables.DIM_PRODUCT, tables.FACT_ORDERS):
        rows_before = warehouse.read(table).collect()
        with pytest.raises(SparkRuntimeException):
            warehouse.overwrite(table, with_runtime_failure(warehouse.read(table)))
        assert_same_rows(warehouse.read(table), rows_before)

    write_landing_file(landing, ORDERS, 6, ["1,mug,1,11/5/2023 9:00,7"], day(1), 11)
    build.build(warehouse, load)
    assert_same_rows(read_revenues(warehouse), [("1", 2.0), ("2", 5.0)])


def test_catalog_metadata_matches_standard_build(spark, awkward_dir):
    column_metadata = queries.build_into_catalog(spark, awkward_dir).collect()
    assert len(column_metadata) == 63
    expected_totals = {
        row[:3] for row in run_spec("control_totals", awkward_dir).fetchall()
    }
    assert {
        (row.layer, row.table_name, row.row_count) for row in column_metadata
    } == expected_totals
    partition_columns = {row[2:5] for row in column_metadata if row.partition_position}
    assert partition_columns == {
        ("ingestion_date", "date", 1),
        ("ingestion_hour", "int", 2),
    }
    (invoice_date_metadata,) = (
        row
        for row in column_metadata
        if row[:3] == ("silver", "orders", "invoice_date")
    )
    null_date_rows = (
        run_spec("new_clean_orders", awkward_dir)
        .filter("invoice_date IS NULL")
        .fetchall()
    )
    assert (invoice_date_metadata.data_type, invoice_date_metadata.null_rows) == (
        "timestamp",
        len(null_date_rows),
    )


def test_incremental_update_matches_full_rebuild_on_edge_case_rows(
    spark, warehouse, awkward_dir
):
    extract = Extract(spark, awkward_dir)
    for feed in FEEDS:
        bronze.import_history(warehouse, feed, extract.bronze(feed))
    build.build(warehouse, bronze.load_nothing)

    landing = Recording.of(extract).restore()
    build.update(warehouse, partial(bronze.load_deliveries, landing=landing))

    assert_matches_spec(build.control_totals(warehouse), "control_totals", awkward_dir)
    for stage in stages.STAGES:
        assert stage.is_built(warehouse)
        rebuilt_df = stage.transform(*map(warehouse.read, stage.inputs))
        assert_same_rows(warehouse.read(stage.table), rebuilt_df)
    audit_df = audits.audit(audits.StarSchema(warehouse.read), warehouse)
    assert [result.passed for result in audit_df.collect()] == [True] * 12
