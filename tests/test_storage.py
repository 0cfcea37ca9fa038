"""Tests for scratch storage and versioned tables."""

import subprocess
import sys
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tillroll.operators import add_up
from tillroll.sinks.versioned import VersionedTable, list_superseded_folders
from tillroll.storage import files
from tillroll.storage.scratch import Workspace, materialize, get_checkpoint_root

SCHEMA = "key int, value bigint"


@pytest.fixture
def open_table(spark, tmp_path):
    """Return a function that reopens the table as a new run would, partitioned by key div 10."""
    return lambda: VersionedTable(spark, str(tmp_path), SCHEMA, F.expr("key div 10"))


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_local_session_creates_default_checkpoint_dir_once():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    (root,) = {get_checkpoint_root(session), get_checkpoint_root(session)}
    assert Path(root.removeprefix("file:")).is_dir()


def test_local_checkpoint_dir_is_removed_on_process_exit():
    script = (
        "from tillroll.storage import scratch; print(scratch._local_root(), end='')"
    )
    repo_root = Path(__file__).parents[1]
    root = subprocess.check_output(
        [sys.executable, "-c", script], cwd=repo_root, text=True
    )
    assert "tillroll-" in root and not Path(root.removeprefix("file:")).exists()


def test_workspace_cleans_up_tables_on_error(spark):
    with pytest.raises(InterruptedError), Workspace() as workspace:
        path = workspace.store(spark.range(3)).inputFiles()[0]
        raise InterruptedError
    assert not files.exists(spark, path)


def test_merge_rewrites_only_affected_partitions(open_table, rows):
    sum_by_key = partial(add_up, key=["key"])
    open_table().merge(rows((1, 1), (11, 1), (None, 1)), sum_by_key, position=0)
    unaffected_files = open_table().read(["1"]).inputFiles()
    for _ in range(2):
        open_table().merge(rows((1, 5), (21, 5), (None, 5)), sum_by_key, position=1)
    assert_rows_equal(open_table().read(), [(1, 6), (11, 1), (21, 5), (None, 6)])
    assert open_table().read(["1"]).inputFiles() == unaffected_files
    assert (open_table().version, open_table().position) == (2, 1)


def test_read_as_of_returns_snapshot_at_position(open_table, rows):
    for position in (10, 20):
        open_table().merge(rows((1, position)), partial(add_up, key=["key"]), position)
    for position, expected in {
        9: [],
        10: [(1, 10)],
        19: [(1, 10)],
        20: [(1, 30)],
    }.items():
        assert_rows_equal(open_table().read_as_of(position), expected)


def test_replace_with_no_rows_clears_partition(open_table, rows):
    open_table().replace([], rows((1, 1), (11, 1)))
    open_table().replace(["0"], rows())
    assert_rows_equal(open_table().read(), [(11, 1)])


def test_failed_write_preserves_previous_version(open_table, rows):
    open_table().replace([], rows((1, 1), (11, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        open_table().replace(
            ["0"], rows((1, 2)).filter(F.raise_error("made-up failure").isNull())
        )
    with pytest.raises(ValueError, match="not replaced"):
        open_table().replace(["0"], rows((1, 2), (12, 2)))
    assert_rows_equal(open_table().read(), [(1, 1), (11, 1)])


def test_commit_from_stale_writer_is_rejected(open_table, rows):
    stale_writer = open_table()
    open_table().replace([], rows((1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.replace([], rows((2, 2)))
    assert_rows_equal(open_table().read(), [(1, 1)])


def test_writer_removes_only_its_own_superseded_directories(
    spark, open_table, rows, tmp_path
):
    open_table().replace([], rows((1, 0)))
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    writer = open_table()
    writer.replace([], rows((11, 0)))
    for value in range(13):
        writer.replace(["0"], rows((1, value)))
    assert_rows_equal(writer.read(), [(1, 12), (11, 0)])
    assert previous_run_dir.exists()
    assert len(list((tmp_path / "data").iterdir())) == 12
    assert list_superseded_folders(spark, str(tmp_path)) == [str(previous_run_dir)]
