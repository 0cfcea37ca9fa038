"""A table of daily revenue per store, refreshed incrementally from the feed's new files."""

import re
from collections.abc import Iterable
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.dates import timestamp_ntz_literal, sale_month
from tillroll.functions.measures import revenue
from tillroll.operators import filter_categories, require
from tillroll.operators.joins import broadcast_if_small
from tillroll.sinks.versioned import NULL_PARTITION, VersionedTable
from tillroll.storage.scratch import Workspace

_STORE_DAY_KEY = ["location", "sale_date"]
_SCHEMA = """location string, sale_date date, sales bigint,
    additions array<struct<last_received: timestamp_ntz, sales: bigint>>,
    file string, read_until timestamp_ntz"""


class DailySalesTable:
    """Table at ``path`` holding ``sales`` in ``categories`` per store and day.

    Lines can arrive out of order, so a single watermark cannot track what has been processed. The
    table keeps a checkpoint row with a watermark for each feed file instead. These rows have no
    date, so they form their own partition, which is committed atomically with the daily totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: Iterable[str] = NUTRITION_CATEGORIES,
    ):
        self.stored = VersionedTable(spark, path, _SCHEMA, sale_month())
        self._categories = list(categories)

    def refresh(self, feed: DataFrame, until: datetime | None = None) -> None:
        """Add the unprocessed lines that were received before ``until``.

        ``feed`` must be read directly from files. If a previously processed file has been modified
        or deleted, for example by compaction, the table is fully rebuilt.
        """
        table = self.stored
        cutoff = timestamp_ntz_literal(until or datetime.max)
        with Workspace() as workspace:
            input_files = workspace.store(_files_of(feed))
            checkpoints = table.read([NULL_PARTITION]).select("file", "read_until")
            needs_rebuild = not checkpoints.join(
                input_files, "file", "left_anti"
            ).isEmpty()
            files = input_files.join(
                checkpoints.filter(F.lit(not needs_rebuild)), "file", "left"
            )
            pending_files = workspace.store(
                files.filter(F.isnull("read_until") | (F.col("read_until") < cutoff))
            )
            paths = [path for (path,) in pending_files.select("file_path").collect()]
            if not paths and not needs_rebuild:
                return
            # Spark prunes the file listing with this filter, so no other files are opened.
            lines = feed.filter(F.col("_metadata.file_path").isin(paths)).select(
                "*", _file_signature()
            )
            new_sales = workspace.store(
                self._additions(
                    lines.filter(F.col("received_at") < cutoff), pending_files
                )
            )
            affected_partitions = (
                set() if needs_rebuild else table.partitions_of(new_sales)
            )
            daily_sales = (
                table.read(affected_partitions)
                .select(*new_sales.columns)
                .union(new_sales)
                .groupBy(*_STORE_DAY_KEY)
            )
            daily_sales = daily_sales.agg(
                F.sum("sales").alias("sales"),
                F.flatten(F.collect_list("additions")).alias("additions"),
            )
            new_checkpoints = files.select(
                "file", F.greatest("read_until", cutoff).alias("read_until")
            )
            partitions_to_replace = (
                table.partitions
                if needs_rebuild
                else affected_partitions | {NULL_PARTITION}
            )
            table.replace(
                partitions_to_replace,
                daily_sales.unionByName(new_checkpoints, allowMissingColumns=True),
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the table, which later refreshes do not affect."""
        return require(self.stored.read(), "sale_date").select(*_STORE_DAY_KEY, "sales")

    def changes_since(self, until: datetime) -> DataFrame:
        """Return each store day with its ``sales_before``, as of the refreshes up to ``until``.

        ``status`` indicates whether the day is new, unchanged or restated.
        """
        prior_additions = F.filter(
            "additions",
            lambda addition: addition["last_received"] < timestamp_ntz_literal(until),
        )
        initial_value = F.lit(None).cast("bigint")
        sales_before = F.aggregate(
            prior_additions["sales"],
            initial_value,
            lambda acc, x: F.zeroifnull(acc) + x,
        )
        status = (
            F.when(F.col("sales_before").isNull(), "new")
            .when(F.col("sales_before") == F.col("sales"), "unchanged")
            .otherwise("restated")
        )
        daily_sales = require(self.stored.read(), "sale_date").withColumn(
            "sales_before", sales_before
        )
        return daily_sales.select(
            *_STORE_DAY_KEY, "sales_before", "sales", status.alias("status")
        )

    def _additions(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Sum sales per store day, skipping lines received before their file's watermark."""
        sales = F.sum(revenue()).alias("sales")
        addition = F.struct(F.max("received_at").alias("last_received"), sales)
        return (
            require(
                filter_categories(lines, self._categories),
                *_STORE_DAY_KEY,
                "unit_price",
                "quantity",
            )
            .join(broadcast_if_small(files), "file")
            .filter(
                F.isnull("read_until") | (F.col("received_at") >= F.col("read_until"))
            )
            .groupBy(*_STORE_DAY_KEY)
            .agg(sales, F.array(addition).alias("additions"))
        )


def _files_of(feed: DataFrame) -> DataFrame:
    """List each input ``file`` and its ``file_path``. Spark returns URIs but expects globs."""
    patterns = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in feed.inputFiles()
    ]
    listing = feed.sparkSession.read.format("binaryFile").load(patterns)
    return listing.select(_file_signature(), "_metadata.file_path")


def _file_signature() -> Column:
    metadata_columns = (f"_metadata.file_{field}" for field in ("path", "size"))
    return F.concat_ws(
        " ", *metadata_columns, F.unix_millis("_metadata.file_modification_time")
    ).alias("file")
