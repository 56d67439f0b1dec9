"""Test helpers for comparing DataFrames with each other and with the SQL specifications."""

import math
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.feeds import Feed
from tillhouse.specs import spec_sql

SURROGATE_KEYS = {"order_key", "customer_key", "product_key"}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2023, 12, 31) + timedelta(days=number)


def create_df(spark: SparkSession, schema: str, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows. Naive timestamps are treated as UTC."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def create_raw_df(spark: SparkSession, feed: Feed, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame of raw feed rows, including their ingestion columns."""
    ingestion_fields = ["ingestion_date date", "ingestion_hour int"][: len(feed.stamps)]
    return create_df(spark, ", ".join([feed.text_schema, *ingestion_fields]), rows)


def with_runtime_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails during task execution rather than during planning."""
    return df.repartition(1).where(F.assert_true(F.spark_partition_id() < 0).isNull())


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_to_naive_utc, row)) for row in zip(*columns)]


def _to_naive_utc(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def run_spec(name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    # Some specs use naive pairwise joins. Disable spilling so large inputs fail, not fill the disk.
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.sql(spec_sql(name))


def assert_matches_spec(result: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the result matches the SQL spec, allowing extra surrogate key columns."""
    expected = run_spec(name, data_dir)
    assert set(result.columns) - set(expected.columns) <= SURROGATE_KEYS
    assert_same_rows(result.select(*expected.columns), expected.fetchall())


def assert_same_rows(actual: DataFrame, expected: DataFrame | Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance for summation order."""
    if isinstance(expected, DataFrame):
        expected = collect_rows(expected.select(*actual.columns))
    actual_rows = sorted(collect_rows(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row)
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _row_sort_key(row: tuple) -> tuple:
    exact = ["" if isinstance(value, float) else repr(value) for value in row]
    doubles = [value for value in row if isinstance(value, float)]
    return exact, [(1, 0.0) if math.isnan(value) else (0, value) for value in doubles]


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return found == wanted and type(found) is type(wanted)


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(folder: str) -> set[str]:
    """List the Parquet files under a folder recursively. Rewritten files get new names."""
    root = Path(folder.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}
