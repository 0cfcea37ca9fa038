"""Apply corrections to the POS feed and report the days they restate.

A correction either holds the full corrected line or voids it. The latest correction applies, and
any correction takes precedence over the line as originally received.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.dates import Period, period_start
from tillroll.functions.measures import in_categories, safe_divide, sum_where
from tillroll.operators import first_deliveries, require
from tillroll.operators.joins import broadcast_if_small, fits_broadcast, filter_by_keys
from tillroll.schema import SALE_COLUMNS, TABLES
from tillroll.sinks.versioned import VersionedTable
from tillroll.storage.scratch import Workspace, materialize


class LineTable:
    """Sale line table at ``path``, with one row per ``line_id``, partitioned by sale ``period``.

    Each row records its source delivery or correction, and voided lines are kept as tombstones.
    Writes are therefore idempotent, and lines and corrections may arrive in any order.

    A write rewrites only the partitions that its lines move into or out of. For a large chain,
    choose a short period and batch the corrections.
    """

    def __init__(self, spark: SparkSession, path: str, period: Period = "month"):
        schema = f"{TABLES['line_corrections'].toDDL()}, received_at timestamp_ntz"
        partition_expr = period_start("sale_date", period)
        self.stored = VersionedTable(
            spark, path, schema, partition_expr, order=["line_id"]
        )

    def receive(self, feed: DataFrame) -> None:
        """Store the first delivery of each line in the POS feed."""
        with Workspace() as workspace:
            self._merge(first_deliveries(feed, workspace).drop("deliveries"))

    def correct(self, corrections: DataFrame) -> None:
        """Atomically update, insert and void lines."""
        self._merge(get_latest_corrections(corrections).fillna({"is_void": False}))

    def read(self) -> DataFrame:
        """Return the current lines; ``is_corrected`` flags those that come from a correction."""
        lines = self.stored.read().filter(~F.col("is_void").eqNullSafe(True))
        is_corrected = F.col("correction_id").isNotNull()
        return lines.select(
            "line_id", *SALE_COLUMNS, is_corrected.alias("is_corrected")
        )

    def _merge(self, incoming: DataFrame) -> None:
        """Upsert the incoming rows that are new or supersede the stored ones.

        A correction supersedes any received line, so it is compared with stored corrections only.
        The lookup of the line it replaces skips partitions that are already being rewritten.
        """
        table = self.stored
        incoming = table.read([]).unionByName(incoming, allowMissingColumns=True)
        if not table.partitions:
            table.replace([], incoming)
            return
        with Workspace() as workspace:
            incoming = workspace.store(incoming)
            only_corrections = incoming.filter(F.isnull("correction_id")).isEmpty()
            existing = (
                table.read().filter(_is_correction())
                if only_corrections
                else table.read()
            )
            updates = workspace.store(self._winners(incoming, existing))
            dates = F.array(
                "sale_date", F.nvl2("holder", "holder.sale_date", "sale_date")
            )
            affected_partitions = table.partitions_of(
                updates.select(F.explode(dates).alias("sale_date"))
            )
            if not affected_partitions:
                return
            if only_corrections:
                other_lines = table.read(
                    set(table.partitions) - affected_partitions
                ).filter(~_is_correction())
                affected_partitions |= table.partitions_of(
                    filter_by_keys(other_lines, updates, "line_id")
                )
            self._upsert(affected_partitions, updates.drop("holder"))

    def _upsert(self, partitions: set[str], updates: DataFrame) -> None:
        """Upsert ``updates``. If their ids can be broadcast, unchanged rows are not shuffled."""
        table, line_ids = self.stored, updates.select("line_id")
        if fits_broadcast(line_ids):
            line_ids = F.broadcast(line_ids)
            table.amend(
                partitions,
                lambda lines: lines.join(line_ids, "line_id", "left_anti"),
                updates,
            )
        else:
            unchanged = table.read(partitions).join(
                line_ids.hint("merge"), "line_id", "left_anti"
            )
            table.replace(partitions, unchanged.unionByName(updates))

    def _winners(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the rows to upsert; ``holder`` is the ``existing`` row each replaces, if any."""
        existing_row = F.struct(
            "sale_date", "received_at", _correction_sort_key().alias("recency")
        ).alias("holder")
        matches = filter_by_keys(existing, incoming, "line_id").select(
            "line_id", existing_row
        )
        should_upsert = (
            F.col("holder").isNull()
            | (F.col("received_at") < F.col("holder.received_at"))
            | (_correction_sort_key() > F.col("holder.recency"))
        )
        return incoming.join(matches, "line_id", "left").filter(should_upsert)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each ``line_id``."""
    payload = F.struct(*(name for name in corrections.columns if name != "line_id"))
    latest = F.max_by(payload, _correction_sort_key()).alias("latest")
    return corrections.groupBy("line_id").agg(latest).select("line_id", "latest.*")


def find_restated_days(
    feed: DataFrame,
    corrections: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
) -> DataFrame:
    """Return the store days whose revenue, in total or in ``categories``, the corrections change.

    A received line counts towards the "before" totals and, unless corrected, the "after" totals.
    A correction counts towards the "after" totals unless it voids its line.
    """
    is_target = in_categories(categories).alias("is_target")
    line_columns = ["line_id", "location", "sale_date", "line_total", is_target]
    latest_corrections = materialize(
        get_latest_corrections(
            corrections.select(
                *line_columns, "is_void", "corrected_at", "correction_id"
            )
        )
    )
    received_lines = (
        first_deliveries(feed.select(*line_columns, "received_at"))
        .join(
            _changed_line_ids(latest_corrections).withColumn("after", F.lit(False)),
            "line_id",
            "left",
        )
        .fillna({"after": True})
    )
    in_before = F.col("received_at").isNotNull()
    in_after = F.col("after")
    is_target = F.col("is_target")
    return (
        latest_corrections.withColumn("after", ~F.col("is_void"))
        .unionByName(received_lines, allowMissingColumns=True)
        .transform(require, "location", "sale_date", "line_total")
        .groupBy("location", "sale_date")
        .agg(
            sum_where(in_before & is_target, "line_total").alias("target_before"),
            sum_where(in_before, "line_total").alias("total_before"),
            sum_where(in_after & is_target, "line_total").alias("target_after"),
            sum_where(in_after, "line_total").alias("total_after"),
        )
        .filter("target_before != target_after OR total_before != total_after")
        .withColumn("share_after", safe_divide("target_after", "total_after"))
    )


def _changed_line_ids(stored_corrections: DataFrame) -> DataFrame:
    """Return the ids of changed lines, broadcast if small enough to avoid a shuffle in joins."""
    return broadcast_if_small(stored_corrections.select("line_id"))


def _is_correction() -> Column:
    """Match stored corrections. These columns allow data skipping; ``corrected_at`` does not."""
    return F.col("correction_id").isNotNull() | F.col("is_void").isNotNull()


def _correction_sort_key() -> Column:
    """Return the sort key for a line's corrections. Received lines have nulls and sort first."""
    return F.struct("corrected_at", "correction_id")
