"""Deduplication of redelivered lines across micro-batches and restarts, with no time limit."""

from bisect import bisect
from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import array_literal
from tillroll.operators.deliveries import earliest_per_line, first_deliveries
from tillroll.operators.joins import filter_by_keys
from tillroll.sinks.versioned import VersionedTable
from tillroll.storage.scratch import Workspace

_MIN_LINE_ID = -(2**63)
# An id range is compacted once it has _RANGE_PARTS partitions, and split above _RANGE_ROWS rows.
_RANGE_PARTS = 16
_RANGE_ROWS = 8_000_000


class DeliveryLog:
    """Append-only changelog of the earliest delivery per ``line_id``, partitioned by id range.

    Each batch appends lines with ``sign`` 1 if they are new or were received before the earliest
    logged delivery. A superseded delivery is retracted by appending it again with ``sign`` -1. Sums
    over deduplicated lines can thus be updated incrementally by adding each batch's signed rows.

    A batch reads only the ranges containing its ids and adds one partition to each. Partitions are
    named after the range's lower bound and the id of the batch that wrote them. ``details`` is the
    DDL schema of the columns to store alongside ``line_id`` and ``received_at``.
    """

    def __init__(self, spark: SparkSession, path: str, details: str):
        schema = f"""line_id bigint, received_at timestamp_ntz, {details}, sign int,
            batch_id bigint, part string"""
        self.stored = VersionedTable(
            spark, path, schema, F.col("part"), order=["line_id"]
        )

    def record(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Log the latest batch idempotently and return its signed rows."""
        if not self.stored.has_reached(batch_id):
            with Workspace() as workspace:
                deduplicated_df = first_deliveries(batch_df, workspace).drop(
                    "deliveries"
                )
                entries_df = workspace.store(
                    deduplicated_df.withColumn("sign", F.lit(1))
                )
                if self.stored.partitions:
                    entries_df = workspace.store(self._against_log(entries_df))
                self._append(
                    entries_df.withColumn("batch_id", F.lit(batch_id)), batch_id
                )
        partitions = [
            name for name in self.stored.partitions if name.endswith(f"_{batch_id}")
        ]
        return self.stored.read(partitions).filter(F.col("batch_id") == batch_id)

    def _against_log(self, entries_df: DataFrame) -> DataFrame:
        """Return new or earlier deliveries, plus retractions of the logged rows they supersede."""
        logged_df = self.stored.read(self._parts_of(self._rows_per_range(entries_df)))
        retractions_df = (
            filter_by_keys(logged_df, entries_df, "line_id")
            .transform(earliest_per_line)
            .withColumn("sign", F.lit(-1))
            .select("line_id", F.struct(*entries_df.columns).alias("withdrawal"))
        )
        is_earlier = F.col("received_at") < F.col("withdrawal.received_at")
        return (
            entries_df.join(retractions_df, "line_id", "left")
            .filter(F.col("withdrawal").isNull() | is_earlier)
            .select(F.inline(F.array(F.struct(*entries_df.columns), "withdrawal")))
            .filter(F.col("sign").isNotNull())
        )

    def _append(self, entries_df: DataFrame, batch_id: int) -> None:
        """Append the entries, rewriting any affected ranges that are oversized or fragmented."""
        sizes = self._rows_per_range(entries_df)
        sizes += self._rows_per_range(self.stored.read(self._parts_of(sizes)))
        part_counts = Counter(map(_parse_partition_start, self.stored.partitions))
        oversized = {start: size for start, size in sizes.items() if size > _RANGE_ROWS}
        to_rewrite = self._parts_of(
            {
                *oversized,
                *(start for start in sizes if part_counts[start] >= _RANGE_PARTS),
            }
        )
        output_df = entries_df.unionByName(self.stored.read(to_rewrite).drop("part"))
        range_start = _range_start(
            sorted({*self._starts(), *self._cuts(output_df, oversized)})
        )
        partition = F.concat_ws("_", range_start, F.lit(batch_id))
        self.stored.replace(
            to_rewrite, output_df.withColumn("part", partition), batch_id
        )

    def _cuts(self, df: DataFrame, oversized: dict[int, int]) -> list[int]:
        """Return the ids that split oversized ranges into subranges of about half the row limit."""
        if not oversized:
            return []
        starts = self._starts()
        num_ranges = 2 * sum(oversized.values()) // _RANGE_ROWS
        fractions = array_literal(
            [i / num_ranges for i in range(1, num_ranges)], "array<double>"
        )
        quantiles = F.percentile_approx("line_id", fractions, accuracy=100 * num_ranges)
        (split_points,) = (
            df.filter(_range_start(starts).isin(*oversized)).agg(quantiles).first()
        )
        # Quantiles are computed as doubles, which can round a large id into a neighbouring range.
        return [
            point
            for point in split_points
            if starts[bisect(starts, point) - 1] in oversized
        ]

    def _starts(self) -> list[int]:
        return sorted(
            {_MIN_LINE_ID, *map(_parse_partition_start, self.stored.partitions)}
        )

    def _parts_of(self, starts: Collection[int]) -> list[str]:
        return [
            name
            for name in self.stored.partitions
            if _parse_partition_start(name) in starts
        ]

    def _rows_per_range(self, df: DataFrame) -> Counter:
        return Counter(dict(df.groupBy(_range_start(self._starts())).count().collect()))


def _parse_partition_start(partition: str) -> int:
    return int(partition.partition("_")[0])


def _range_start(starts: list[int]) -> Column:
    """Binary search the sorted ``starts`` for the greatest value not exceeding ``line_id``."""
    starts_array = array_literal(starts, "array<bigint>")
    strides = array_literal(
        [2**bit for bit in range((len(starts) - 1).bit_length())], "array<int>"
    )

    def advance_index(index: Column, stride: Column) -> Column:
        can_advance = F.get(starts_array, index + stride) <= F.col("line_id")
        return F.when(can_advance, index + stride).otherwise(index)

    return starts_array[F.aggregate(F.reverse(strides), F.lit(0), advance_index)]
