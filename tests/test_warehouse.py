"""Tests for warehouse write modes and recovery from failed writes."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from tests.helpers import (
    assert_same_rows,
    list_data_files,
    day,
    with_runtime_failure,
    create_df,
)
from tillhouse.sources.catalog import TableOwnershipError
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import TableNotReady, Warehouse

TABLE = Table("silver", "things", "value int, day date, hour int", ("day", "hour"))
FIRST = (day(1), 8)
SECOND = (day(1), 9)
THIRD = (day(2), 8)
ROWS = [(1, *FIRST), (2, *SECOND), (3, *THIRD)]


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, TABLE.schema, rows)


@pytest.fixture
def filled(warehouse, things) -> Warehouse:
    assert warehouse.overwrite(TABLE, things(*ROWS)) == 3
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse, simulating a new process with no persistent catalog."""
    warehouse.spark.sql(f"DROP TABLE IF EXISTS {warehouse.identifier(TABLE)}")
    return Warehouse(warehouse.spark, warehouse.root)


def test_table_is_partitioned_and_queryable_by_name(spark, filled):
    partition_dirs = {
        str(Path(file).parent) for file in list_data_files(filled.location(TABLE))
    }
    assert partition_dirs == {
        f"day={date}/hour={hour}" for date, hour in (FIRST, SECOND, THIRD)
    }
    assert_same_rows(spark.table(filled.identifier(TABLE)), ROWS)
    assert_same_rows(
        reopen_warehouse(filled).read(TABLE).where(TABLE.within([SECOND, THIRD])),
        ROWS[1:],
    )


def test_reading_unbuilt_table_raises(warehouse):
    with pytest.raises(TableNotReady, match="has not been built"):
        warehouse.read(TABLE)


def test_overwrite_removes_old_partitions(filled, things):
    filled.overwrite(TABLE, things((9, *SECOND)))
    assert_same_rows(filled.read(TABLE), [(9, *SECOND)])


@pytest.mark.parametrize("write", [Warehouse.replace, Warehouse.rewrite])
def test_only_specified_partitions_are_replaced_or_emptied(filled, things, write):
    files_before = list_data_files(filled.location(TABLE))
    assert write(filled, TABLE, things((9, *FIRST)), [FIRST, SECOND]) == 1
    assert_same_rows(filled.read(TABLE), [(9, *FIRST), (3, *THIRD)])
    (unchanged_file,) = files_before & list_data_files(filled.location(TABLE))
    assert unchanged_file.startswith(f"day={day(2)}")


def test_rewrite_can_read_from_target_table(filled):
    filled.rewrite(
        TABLE, filled.read(TABLE).selectExpr("-value AS value", "day", "hour")
    )
    assert_same_rows(filled.read(TABLE), [(-value, *rest) for value, *rest in ROWS])


def test_files_are_sorted_for_data_skipping(spark, warehouse):
    table = Table(
        "silver", "sorted", "id bigint, part bigint", ("part",), sort_by=("id",)
    )
    df = spark.range(500).selectExpr("xxhash64(id) AS id", "id % 2 AS part")
    warehouse.overwrite(table, df)
    warehouse.append(table, df)
    table_dir = warehouse.location(table).removeprefix("file:")
    for file in list_data_files(table_dir):
        ids = pq.ParquetFile(f"{table_dir}/{file}").read()["id"].to_pylist()
        assert ids == sorted(ids)


@pytest.mark.parametrize(
    "table", [TABLE, replace(TABLE, partition_by=())], ids=["parted", "whole"]
)
def test_failed_overwrite_leaves_existing_rows_readable(warehouse, things, table):
    warehouse.overwrite(table, things(*ROWS))
    files_before = list_data_files(warehouse.root)
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite(table, with_runtime_failure(things((9, *FIRST))))
    assert_same_rows(reopen_warehouse(warehouse).read(table), ROWS)
    assert list_data_files(warehouse.root) == files_before


@pytest.mark.parametrize("keeps_checksum", [True, False])
@pytest.mark.parametrize("text", ["", '{"finished": tr'])
def test_corrupt_status_file_blocks_reads_until_writer_repairs_it(
    filled, text, keeps_checksum
):
    status_dir = Path(filled.root.removeprefix("file:"), "_status")
    (status_dir / f"{TABLE}.json").write_text(text)
    if not keeps_checksum:
        (status_dir / f".{TABLE}.json.crc").unlink()
    warehouse = reopen_warehouse(filled)
    assert not warehouse.is_built(TABLE, [])
    with pytest.raises(TableNotReady, match="half written"):
        warehouse.read(TABLE)
    assert_same_rows(warehouse.read_for_update(TABLE), ROWS)


def test_failed_append_blocks_reads_and_restores_session_config(spark, filled, things):
    original_conf = spark.conf.getAll
    with pytest.raises(SparkRuntimeException):
        filled.append(TABLE, with_runtime_failure(things((9, *FIRST))))
    assert spark.conf.getAll == original_conf
    warehouse = reopen_warehouse(filled)
    with pytest.raises(TableNotReady, match="half written"):
        warehouse.read(TABLE)
    warehouse.append(
        TABLE, things((9, *FIRST)).subtract(warehouse.read_for_update(TABLE))
    )
    assert_same_rows(warehouse.read(TABLE), [*ROWS, (9, *FIRST)])


def test_failed_initial_write_blocks_table_until_overwritten(warehouse, things):
    with pytest.raises(SparkRuntimeException):
        warehouse.overwrite(TABLE, with_runtime_failure(things(*ROWS)))
    warehouse = reopen_warehouse(warehouse)
    with pytest.raises(TableNotReady, match="half written"):
        warehouse.read(TABLE)
    with pytest.raises(TableNotReady):
        warehouse.replace(TABLE, things((9, *FIRST)), [FIRST])
    warehouse.overwrite(TABLE, things(*ROWS))
    assert_same_rows(warehouse.read(TABLE), ROWS)


def test_failed_replace_blocks_table_until_affected_partitions_are_replaced(
    filled, things
):
    with pytest.raises(SparkRuntimeException):
        filled.replace(TABLE, with_runtime_failure(things((9, *FIRST))), [FIRST])
    warehouse = reopen_warehouse(filled)
    with pytest.raises(TableNotReady, match=f"{day(1)}/8"):
        warehouse.replace(TABLE, things((8, *SECOND)), [SECOND])
    warehouse.replace(TABLE, things((9, *FIRST), (8, *SECOND)), [FIRST, SECOND])
    assert_same_rows(warehouse.read(TABLE), [(9, *FIRST), (8, *SECOND), (3, *THIRD)])


def test_next_writer_completes_rewrite_that_failed_after_deleting_files(
    filled, monkeypatch
):
    def delete_files_and_fail(warehouse, table, *_):
        table_dir = warehouse.location(table).removeprefix("file:")
        for file in list_data_files(table_dir):
            Path(table_dir, file).unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Warehouse, "_insert", delete_files_and_fail)
        filled.rewrite(TABLE, filled.read(TABLE).where("value > 1"), [FIRST])

    warehouse = reopen_warehouse(filled)
    with pytest.raises(TableNotReady):
        warehouse.read(TABLE)
    assert_same_rows(warehouse.read_for_update(TABLE), ROWS[1:])


def test_read_includes_rows_written_by_another_process(spark, filled, things):
    Warehouse(spark, filled.root, f"other_{filled.name}").append(
        TABLE, things((4, day(3), 0))
    )
    assert_same_rows(filled.read(TABLE), [*ROWS, (4, day(3), 0)])


def test_rejects_writes_to_directory_not_owned_by_warehouse(warehouse, things):
    external_file = Path(warehouse.location(TABLE).removeprefix("file:"), "notes.txt")
    external_file.parent.mkdir(parents=True)
    external_file.write_text("keep me")
    replace_all = partial(warehouse.replace, partitions=[FIRST, SECOND, THIRD])
    for write in (
        warehouse.overwrite,
        replace_all,
        warehouse.rewrite,
        warehouse.append,
    ):
        with pytest.raises(TableOwnershipError):
            write(TABLE, things(*ROWS))
    assert external_file.read_text() == "keep me"


def test_rejects_write_to_catalog_table_of_another_warehouse(
    spark, tmp_path, filled, things
):
    conflicting_warehouse = Warehouse(spark, str(tmp_path / "other"), filled.name)
    with pytest.raises(TableOwnershipError):
        conflicting_warehouse.replace(TABLE, things((9, *FIRST)), [FIRST])
    assert_same_rows(filled.read(TABLE), ROWS)
