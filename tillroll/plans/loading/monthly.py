"""A typed table of sale lines, partitioned by month, that loads each export file exactly once.

    sale_month=<first day>/load_no=<n>/*.parquet
    _loads/files/load_no=<n>/             file manifest of each load
    _loads/planned/<n>, _loads/done/<n>   status markers of each load

A load commits its manifest before writing any data, and writes only to its own partitions. A late
file is thus appended to an old month without rewriting it, and interrupted loads are safe to retry.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import timestamp_ntz_literal, sale_month
from tillroll.operators.joins import broadcast_if_small
from tillroll.plans.loading.exports import valid_lines
from tillroll.schema import SALE_LINE
from tillroll.sinks import write_table
from tillroll.sources.tables import read_parquet
from tillroll.storage import files
from tillroll.storage.scratch import Workspace


class MonthlyTable:
    """The monthly table at ``path``. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._loads = f"{path}/_loads"

    @property
    def last_load(self) -> int:
        """The number of the last completed load, or 0 if there is none."""
        return max(
            map(int, files.list_names(self._spark, f"{self._loads}/done")), default=0
        )

    def load(self, exports: DataFrame, until: datetime | None = None) -> None:
        """Append the valid lines in ``exports``, skipping file names that are already loaded.

        If ``until`` is set, only files whose delivery began before it are loaded. An interrupted
        load is completed first, so its files must still be present in ``exports``.
        """
        delivered_at = F.min("delivered_at").alias("delivered_at")
        with Workspace() as workspace:
            input_files = workspace.store(
                exports.groupBy("file_name").agg(delivered_at)
            )
            self._complete_stopped_load(exports, input_files)
            eligible_files = (
                input_files.filter(F.col("delivered_at") < timestamp_ntz_literal(until))
                if until
                else input_files
            )
            new_files = eligible_files.join(
                self.loaded_files(), "file_name", "left_anti"
            )
            if not new_files.isEmpty():
                load_no = self.last_load + 1
                write_table(new_files, f"{self._loads}/files/load_no={load_no}")
                files.publish_record(self._spark, f"{self._loads}/planned/{load_no}")
                self._carry_out(load_no, exports)

    def read(self) -> DataFrame:
        """Return completed loads' lines with file, line number, ``sale_month`` and ``load_no``."""
        schema = (
            f"file_name string, line_no bigint, {SALE_LINE.toDDL()}, sale_month date"
        )
        return self._read(self._path, schema).filter(F.col("load_no") <= self.last_load)

    def loaded_files(self) -> DataFrame:
        """Return each loaded file's delivery time and ``load_no``, even if it has no valid line."""
        return self._listed_files().filter(F.col("load_no") <= self.last_load)

    def summary_since(self, until: datetime) -> DataFrame:
        """Return the line count, units and revenue per month and store.

        ``added_lines`` counts lines loaded later than the files delivered before ``until``.
        """
        prior_files = self.loaded_files().filter(
            F.col("delivered_at") < timestamp_ntz_literal(until)
        )
        is_added = F.col("load_no") > F.zeroifnull(
            prior_files.select(F.max("load_no")).scalar()
        )
        return (
            self.read()
            .withColumn("is_added", is_added)
            .groupBy("sale_month", "location")
            .agg(
                F.count("*").alias("line_count"),
                F.count_if("is_added").alias("added_lines"),
                F.sum("quantity").alias("units"),
                F.sum("line_total").alias("total_sales"),
            )
        )

    def _complete_stopped_load(
        self, exports: DataFrame, input_files: DataFrame
    ) -> None:
        load_no = self.last_load + 1
        if files.exists(self._spark, f"{self._loads}/planned/{load_no}"):
            missing = (
                self._files_of(load_no)
                .join(input_files, "file_name", "left_anti")
                .first()
            )
            if missing:
                raise ValueError(
                    f"stopped load {load_no} needs {missing.file_name} again"
                )
            self._carry_out(load_no, exports)

    def _carry_out(self, load_no: int, exports: DataFrame) -> None:
        manifest = broadcast_if_small(self._files_of(load_no))
        # This lower bound lets the scan skip data delivered before any file in the manifest.
        (min_delivered_at,) = manifest.agg(F.min("delivered_at")).first()
        recent_exports = exports.filter(
            F.col("delivered_at") >= timestamp_ntz_literal(min_delivered_at)
        )
        (
            valid_lines(recent_exports.join(manifest, "file_name", "left_semi"))
            .select("*", sale_month(), F.lit(load_no).alias("load_no"))
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(
                self._path, mode="overwrite", partitionBy=["sale_month", "load_no"]
            )
        )
        files.publish_record(self._spark, f"{self._loads}/done/{load_no}")

    def _files_of(self, load_no: int) -> DataFrame:
        return self._listed_files().filter(F.col("load_no") == load_no)

    def _listed_files(self) -> DataFrame:
        return self._read(
            f"{self._loads}/files", "file_name string, delivered_at timestamp_ntz"
        )

    def _read(self, path: str, schema: str) -> DataFrame:
        paths = [path] if files.exists(self._spark, path) else []
        return read_parquet(self._spark, f"{schema}, load_no int", paths)
