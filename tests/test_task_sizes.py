"""Task count grows with table size while task size stays bounded."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, day, create_df
from tillhouse.analytics import prices
from tillhouse.profiling import ambiguity, columns
from tillhouse.session import small_tasks, temporary_settings
from tillhouse.sources.tables import DIM_PRODUCT, Table

ROW_COUNT = 600_000


@pytest.fixture(scope="module")
def large_dir(spark, tmp_path_factory) -> str:
    """Write enough synthetic product rows for several small scan tasks and return the path."""
    path = str(tmp_path_factory.mktemp("large") / "products")
    spark.range(0, ROW_COUNT, numPartitions=8).selectExpr(
        "sha2(string(id div 2), 256) AS stock_code",
        "'MUG' AS description",
        "string(id % 2) AS unit_price",
        "DATE '2024-01-01' AS ingestion_date",
    ).write.parquet(path)
    return path


@pytest.fixture
def large(spark, large_dir):
    """Yield a DataFrame, read in one task by default, that fails if a task reads over half of it."""
    row_index = F.monotonically_increasing_id() % 2**33
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield spark.read.parquet(large_dir).where(
            F.assert_true(row_index < ROW_COUNT / 2).isNull()
        )


def test_overwrite_uses_small_tasks(warehouse, large):
    assert (
        warehouse.overwrite(Table("silver", "prices", "unit_price string"), large)
        == ROW_COUNT
    )


def test_overlapping_small_tasks_contexts_restore_session_config(spark):
    original_conf = spark.conf.getAll
    first = small_tasks(spark)
    second = small_tasks(spark)
    first.__enter__()
    small_tasks_conf = spark.conf.getAll
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.getAll == small_tasks_conf != original_conf
    assert spark.conf.getAll == original_conf


def test_repeated_keys_uses_small_tasks(large):
    duplicate_keys = columns.repeated_keys(large, ["stock_code"])
    assert_same_rows(duplicate_keys.groupBy("row_count").count(), [(2, ROW_COUNT // 2)])


def test_price_vs_volume_uses_small_tasks(spark, large):
    code = sha256(b"7").hexdigest()
    products = create_df(
        spark, DIM_PRODUCT.schema, [(1, code, "MUG", 2.5, day(1), None, True)]
    )
    lines = large.withColumn("quantity", F.lit(3))
    assert_same_rows(prices.price_vs_volume(lines, products), [(1, code, 2.5, 6)])


def test_price_histogram_uses_small_tasks(large):
    expected = [(day(1), stage, 2, ROW_COUNT // 2) for stage in ambiguity.STAGES]
    assert_same_rows(ambiguity.price_histogram(large), expected)


def test_rows_with_prices_uses_small_tasks(large):
    assert ambiguity.rows_with_prices(large, 2).count() == 2 * ROW_COUNT


def test_column_overview_uses_small_tasks(large):
    assert_same_rows(
        columns.overview(large, ["description"]), [("description", ROW_COUNT, 1, 0, 0)]
    )
