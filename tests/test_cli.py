"""Test the CLI end to end, from three CSV feeds to published tables and reports."""

from functools import partial

import pytest

from tests.helpers import (
    assert_matches_spec,
    assert_same_rows,
    list_data_files,
    day,
    create_df,
)
from tillhouse import cli
from tillhouse.sources import tables
from tillhouse.sources.feeds import CUSTOMERS, FEEDS, ORDERS, PRODUCTS
from tillhouse.sources.warehouse import Warehouse


def tillhouse(spark, *arguments) -> int:
    return cli.main([str(argument) for argument in arguments], spark)


@pytest.fixture
def run(spark):
    return partial(tillhouse, spark)


def write_feed_files(folder, price: str, order_line: str) -> None:
    for feed, line in (
        (CUSTOMERS, "7,Peru"),
        (PRODUCTS, f"mug,MUG,{price}"),
        (ORDERS, order_line),
    ):
        (folder / f"{feed.name}.csv").write_text(f"{feed.header}\n{line}\n")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    """Return the root of a warehouse built from one day's files and updated with the next day's."""
    input_dir = tmp_path_factory.mktemp("files")
    root = tmp_path_factory.mktemp("shop")
    write_feed_files(input_dir, "5", "1,MUG,3,1/1/2024 9:00,7")
    assert (
        tillhouse(
            spark, "build", root, "--files", input_dir, "--date", day(1), "--hour", 9
        )
        == 0
    )
    write_feed_files(input_dir, "4.5", "2,MUG,1,1/2/2024 9:00,")
    assert (
        tillhouse(
            spark, "update", root, "--files", input_dir, "--date", day(2), "--hour", 9
        )
        == 0
    )
    return root


def test_query_writes_full_report_to_output_path(spark, run, shop, tmp_path):
    assert run("query", "revenue_by_country", shop, "--output", tmp_path / "out") == 0
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")), [("Peru", 13.5), ("Unknown", 4.5)]
    )


def test_query_uses_run_date_and_prints_report(run, shop, capsys):
    assert (
        run("query", "top_product_price_drops", shop, "--run-date", "2024-02-10") == 0
    )
    assert "|0.5 " in capsys.readouterr().out


def test_publish_gold_in_another_format_is_idempotent(spark, run, shop):
    for _ in range(2):
        assert run("publish", shop, "spark_catalog", "--format", "orc") == 0
    published_df = spark.table("spark_catalog.gold.fact_orders")
    assert all(file.endswith(".orc") for file in published_df.inputFiles())
    assert_same_rows(published_df, Warehouse(spark, str(shop)).read(tables.FACT_ORDERS))


def test_publish_refuses_to_overwrite_table_it_does_not_own(spark, run, shop):
    spark.sql("CREATE NAMESPACE silver")
    spark.range(3).write.saveAsTable("silver.customers")
    assert (
        run("publish", shop, "spark_catalog", "--format", "orc", "--layers", "silver")
        == 1
    )
    assert spark.table("silver.customers").columns == ["id"]


def test_audit_fails_until_corrupt_table_is_rebuilt(spark, run, shop):
    warehouse = Warehouse(spark, str(shop))
    warehouse.append(tables.DIM_DATE, warehouse.read(tables.DIM_DATE))
    assert run("audit", shop) == 1
    assert run("build", shop) == 0
    assert run("audit", shop) == 0


def test_only_silver_stages_accept_date_range(spark, run, shop):
    files_before = list_data_files(str(shop))
    assert run("stage", shop, "clean_products", "--first", day(2)) == 0
    rewritten_partitions = {
        file.rpartition("/")[0] for file in files_before - list_data_files(str(shop))
    }
    assert rewritten_partitions == {f"silver/products/ingestion_date={day(2)}"}
    with pytest.raises(SystemExit):
        run("stage", shop, "build_dim_date", "--first", day(2))


def test_settle_applies_conflict_resolutions_from_table(run, shop, empty_dir, capsys):
    assert run("settle", shop, f"{empty_dir}/product_rulings.parquet") == 0
    assert "settled_snapshots" in capsys.readouterr().out


def test_build_catalog_writes_directly_to_catalog(spark, run, tmp_path):
    write_feed_files(tmp_path, "5", "1,MUG,3,1/1/2024 9:00,7")
    namespace_args = "--namespaces", "raw", "clean", "mart"
    assert (
        run("build-catalog", "spark_catalog", *namespace_args, "--files", tmp_path) == 0
    )
    assert_same_rows(spark.table("mart.fact_orders").select("revenue"), [(15.0,)])


def test_stage_fails_when_input_table_is_missing(run, tmp_path, caplog):
    assert run("stage", tmp_path, "build_dim_date") == 1
    assert "silver.orders has not been built" in caplog.text


def test_imports_bronze_from_extract(spark, run, tmp_path, awkward_dir):
    assert run("import", tmp_path, "--extract", awkward_dir) == 0
    assert run("stage", tmp_path, "clean_products") == 0
    products_df = Warehouse(spark, str(tmp_path)).read(PRODUCTS.silver)
    assert_matches_spec(products_df, "clean_products", awkward_dir)


def test_imports_bronze_from_tables_with_csv_header_column_names(spark, run, tmp_path):
    spark.sql("CREATE NAMESPACE elsewhere")
    for feed in FEEDS:
        column_names = feed.header.split(",")
        schema = " string, ".join(
            [*column_names, "ingestion_date date, ingestion_hour int"]
        )
        create_df(spark, schema, [(*column_names, day(1), 9)]).write.saveAsTable(
            f"elsewhere.{feed.name}"
        )
    assert (
        run("import", tmp_path, "--namespace", "elsewhere", "--name", "imported") == 0
    )
    expected = [("CustomerID", "Country", None, day(1))]
    assert_same_rows(spark.table("imported_bronze.customers"), expected)


def test_help_lists_queries_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "revenue_by_country Net revenue" in " ".join(capsys.readouterr().out.split())
