"""Intermediate results are written to the shared directory; a scope deletes only its own files."""

from tillhouse.session import temporary_settings
from types import SimpleNamespace

import pytest

from tests.helpers import list_data_files
from tillhouse.scratch import materialise, scratch_folder, scratch_scope
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.threads import parallel_map


@pytest.fixture
def shared(spark, tmp_path):
    """The folder that ``spark.checkpoint.dir`` names during the test."""
    with (
        temporary_settings(
            spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
        ),
        temporary_settings(spark, {"spark.checkpoint.dir": str(tmp_path)}),
    ):
        yield tmp_path


def test_scope_deletes_only_files_created_by_its_threads(spark, shared):
    (shared / "theirs.txt").write_text("keep me")
    unscoped_df = materialise(spark.range(3))
    paths_before = set(shared.iterdir())
    with scratch_scope():
        parallel_map(spark, lambda count: materialise(spark.range(count)), [1, 2])
        assert len(set(shared.iterdir()) - paths_before) == 2
    assert set(shared.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_temporary_warehouse_is_cleaned_up_on_scope_exit(spark, shared):
    with scratch_scope():
        warehouse = Warehouse.temporary(spark)
        warehouse.overwrite(Table("gold", "numbers", "id bigint"), spark.range(3))
        assert list_data_files(str(shared))
    assert not list(shared.iterdir())
    assert not spark.catalog.databaseExists(f"{warehouse.name}_gold")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
