"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that is used twice, or that feeds the next step of an iteration, is written there as
Parquet. Unlike a cached one it survives the loss of any executor, and its size on disk tells the
planner whether it may be broadcast. Each application has a folder of its own, which is removed
when the application ends.
"""

import atexit
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.storage.files import ManagedFolder

_application_folders: dict[tuple[str, str], str] = {}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a private temporary directory that is deleted on process exit."""
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tillroll-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return f"file:{temp_dir.name}"


def scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Allocate a unique directory in shared storage that is deleted on application exit."""
    root = get_checkpoint_root(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        app_folder = ManagedFolder(spark, root, "tillroll")
        app_folder.remove_at_exit()
        _application_folders[key] = app_folder.path
    return ManagedFolder(spark, _application_folders[key], purpose)


def output_or_scratch(spark: SparkSession, output_path: str | None) -> str:
    """Return ``output_path`` if set, or a scratch path when only the job's result is needed."""
    return output_path or scratch_folder(spark, "output").path


def materialize(rows: DataFrame) -> DataFrame:
    """Evaluate ``rows`` once and persist it to a scratch table until the application exits."""
    return Workspace().store(rows)


@contextmanager
def bucketed(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Yield ``rows`` as a temporary bucketed table, so joins on ``key`` do not shuffle it.

    Spark stores bucketing metadata in the catalog, so the table is registered for the ``with`` block.
    """
    spark = rows.sparkSession
    table_name = f"tillroll_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Workspace() as workspace:
        writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
        writer.saveAsTable(table_name, format="parquet", path=workspace.new_path(spark))
        try:
            yield spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")


class Workspace:
    """Manages scratch tables that are deleted early, by ``release`` or on exiting a ``with`` block."""

    def __init__(self) -> None:
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release()

    def new_path(self, spark: SparkSession) -> str:
        """Allocate a unique path managed by this workspace."""
        self._folders.append(scratch_folder(spark, "step"))
        return self._folders[-1].path

    def store(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch table and return a DataFrame that reads it back."""
        path = self.new_path(rows.sparkSession)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def release(self, keep_last: int = 0) -> None:
        """Delete this workspace's tables, except for the ``keep_last`` most recent."""
        while len(self._folders) > keep_last:
            self._folders.pop(0).remove()
