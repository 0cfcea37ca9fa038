"""Versioned Parquet tables with atomic commits.

Plain Parquet cannot replace multiple directories atomically. Each commit therefore writes the
affected partitions to a new directory, then publishes a small manifest that maps each partition
to its current location::

    data/write-<random>/partition=<value>/*.parquet
    versions/<number>.json

A crash leaves either the old or the new version intact. Concurrent writers are not supported.
"""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass, field
from itertools import islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.sources.tables import read_parquet
from tillroll.storage import files
from tillroll.storage.scratch import Workspace

# Spark's partition name for null values. It sorts after every date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Number of versions kept readable for in-flight queries.
_RETAINED_VERSIONS = 10
# Files of at least this size are not worth a shuffle to compact.
LARGE_FILE_BYTES = 2**20
_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    position: int | None = None
    # Maps each partition value to the directory of the commit that last wrote it.
    folders: dict[str, str] = field(default_factory=dict)


class VersionedTable:
    """A versioned table at ``path``, partitioned by the ``partition`` expression.

    Partition values must be low-cardinality dates, numbers or simple strings. Partitions are
    rewritten in full, so the cost of a commit depends on the partitions it affects. Each is
    compacted into as few files as its size allows, sorted by the ``order`` columns. An instance
    sees the snapshot that was current when it was created, plus its own commits.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
        order: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._order = order
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = F.lit(0) if partition is None else partition
        self._manifest = next(_read_manifests(spark, path), _Manifest())
        self._written: list[files.ManagedFolder] = []
        self._recent: deque[_Manifest] = deque(maxlen=_RETAINED_VERSIONS)

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest.version

    @property
    def position(self) -> int | None:
        """The source offset recorded by the latest commit."""
        return self._manifest.position

    @property
    def partitions(self) -> list[str]:
        """The sorted values of all non-empty partitions."""
        return sorted(self._manifest.folders)

    def has_reached(self, position: int) -> bool:
        """Return whether the source offset ``position`` has already been committed."""
        return self.position is not None and position <= self.position

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``."""
        values = df.select(self._partition.cast("string")).distinct()
        return {value or NULL_PARTITION for (value,) in values.collect()}

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        folders = self._manifest.folders
        selected_partitions = (
            folders if partitions is None else folders.keys() & set(partitions)
        )
        return self._read({value: folders[value] for value in selected_partitions})

    def read_as_of(self, position: int) -> DataFrame:
        """Read the snapshot preceding the first commit with an offset greater than ``position``."""
        for manifest in _read_manifests(self._spark, self._path):
            if manifest.position is None or manifest.position <= position:
                return self._read(manifest.folders)
        return self._read({})

    def replace(
        self, partitions: Iterable[str], df: DataFrame, position: int | None = None
    ) -> None:
        """Overwrite ``partitions`` with ``df``, which may also add new partitions."""
        self._switch_to(self._write_gathered(df), partitions, position)

    def amend(
        self,
        partitions: Iterable[str],
        keep: Callable[[DataFrame], DataFrame],
        new_rows: DataFrame,
    ) -> None:
        """Atomically rewrite ``partitions`` as ``keep(existing rows)`` plus ``new_rows``.

        ``keep`` must be a narrow, row-wise transformation, such as a filter or a broadcast join.
        Large files are then copied in row order without a shuffle or sort, though several may be
        concatenated. Only small files are compacted, together with the new rows.
        """
        partitions = set(partitions)
        existing = self.read(partitions)
        is_large = F.col("_metadata.file_size") >= LARGE_FILE_BYTES
        if partitions.isdisjoint(self.partitions):
            self.replace(partitions, keep(existing).unionByName(new_rows))
            return
        folder = self._write_gathered(
            keep(existing.filter(~is_large)).unionByName(new_rows)
        )
        self._append_unmoved(keep(existing.filter(is_large)), folder)
        self._switch_to(folder, partitions)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        position: int,
    ) -> None:
        """Rewrite the partitions affected by ``changes`` as ``merge_fn(existing rows, changes)``.

        This is a no-op if ``position`` is already committed, so retries are idempotent.
        """
        if self.has_reached(position):
            return
        with Workspace() as workspace:
            affected: set[str] = set()
            if self.partitions:
                changes = workspace.store(changes)
                affected = self.partitions_of(changes)
            self.replace(affected, merge_fn(self.read(affected), changes), position)

    def _read(self, folders: dict[str, str]) -> DataFrame:
        paths = [
            f"{self._path}/data/{name}/partition={value}"
            for value, name in folders.items()
        ]
        return read_parquet(self._spark, self._schema, paths)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.select(*self._schema.names, self._partition.alias("partition"))

    def _write_gathered(self, df: DataFrame) -> files.ManagedFolder:
        """Write ``df`` to a new directory, compacting each partition into a few sorted files."""
        folder = files.ManagedFolder(self._spark, f"{self._path}/data", "write")
        self._written.append(folder)
        rebalanced_df = self._with_partition(df).hint("rebalance", "partition")
        sorted_df = rebalanced_df.sortWithinPartitions("partition", *self._order)
        sorted_df.write.partitionBy("partition").parquet(folder.path)
        return folder

    def _append_unmoved(self, df: DataFrame, folder: files.ManagedFolder) -> None:
        """Append existing rows to ``folder``, using one open writer per partition to avoid a sort."""
        conf = self._spark.conf
        original_max_writers = conf.get(_MAX_WRITERS_CONFIG_KEY)
        conf.set(_MAX_WRITERS_CONFIG_KEY, len(self.partitions) + 1)
        try:
            self._with_partition(df).write.parquet(folder.path, "append", "partition")
        finally:
            conf.set(_MAX_WRITERS_CONFIG_KEY, original_max_writers)

    def _switch_to(
        self,
        folder: files.ManagedFolder,
        partitions: Iterable[str],
        position: int | None = None,
    ) -> None:
        """Commit a new version that replaces ``partitions`` with the contents of ``folder``."""
        folders = dict(self._manifest.folders)
        for value in partitions:
            folders.pop(value, None)
        for name in files.list_names(self._spark, folder.path):
            _, _, value = name.partition("partition=")
            if value and folders.setdefault(value, folder.name) != folder.name:
                raise ValueError(
                    f"some rows belong to partition {value}, which was not replaced"
                )
        position = self.position if position is None else position
        self._publish(_Manifest(self.version + 1, position, folders))

    def _publish(self, manifest: _Manifest) -> None:
        """Commit ``manifest`` and delete this instance's directories that no retained version uses."""
        path = f"{self._path}/versions/{manifest.version:010d}.json"
        files.publish_record(self._spark, path, asdict(manifest))
        self._manifest = manifest
        self._recent.append(manifest)
        referenced = _referenced_folders(self._recent)
        for folder in self._written:
            if folder.name not in referenced:
                folder.remove()
        self._written = [
            folder for folder in self._written if folder.name in referenced
        ]


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List the data directories of the table at ``path`` that no retained version references.

    Each run only cleans up its own writes, so these are left over from previous runs. They are
    safe to delete while the table has no active writer.
    """
    referenced = _referenced_folders(
        islice(_read_manifests(spark, path), _RETAINED_VERSIONS)
    )
    unreferenced = set(files.list_names(spark, f"{path}/data")) - referenced
    return [
        f"{path}/data/{name}"
        for name in sorted(unreferenced)
        if name.startswith("write-")
    ]


def _read_manifests(spark: SparkSession, path: str) -> Iterator[_Manifest]:
    """Yield the table's manifests, newest first."""
    for name in reversed(files.list_names(spark, f"{path}/versions")):
        yield _Manifest(**files.read_record(spark, f"{path}/versions/{name}"))


def _referenced_folders(manifests: Iterable[_Manifest]) -> set[str]:
    return {name for manifest in manifests for name in manifest.folders.values()}
