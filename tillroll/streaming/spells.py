"""Sessionisation of each store's sales. Late-arriving lines can extend or merge sessions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    Period,
    from_epoch_seconds,
    has_valid_sale_time,
    period_start,
    sale_epoch_seconds,
)
from tillroll.functions.measures import sum_or_zero
from tillroll.operators import require
from tillroll.storage.scratch import Workspace
from tillroll.streaming.live_table import LiveTable


class LiveTradingSessions(LiveTable):
    """Trading sessions, split at gaps over ``max_gap`` seconds, and the gap preceding each one.

    Sessions are partitioned by the ``period`` in which the store's *next* session starts, with the
    latest sessions in a separate partition. A line can only affect sessions whose successor starts
    after it, so partitions before a batch's earliest line are pruned regardless of session length.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        max_gap: int = 1800,
        period: Period = "month",
    ):
        schema = """location string, first_second bigint, last_second bigint, line_count bigint,
            total_sales bigint, silence_before bigint, next_second bigint"""
        next_start = from_epoch_seconds("next_second")
        super().__init__(spark, path, schema, period_start(next_start, period))
        self._max_pause = max_gap

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = require(stream_df, "location").filter(has_valid_sale_time())
        return valid_df.select(
            "location", sale_epoch_seconds().alias("second"), "line_total"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self.stored
        if table.has_reached(batch_id):
            return
        # Lines in a bucket as wide as the maximum gap share a session, so only buckets need sorting.
        time_bucket = F.floor(F.col("second") / self._max_pause).alias("slot")
        buckets_df = batch_df.groupBy("location", time_bucket).agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("line_count"),
            sum_or_zero("line_total").alias("total_sales"),
        )
        with Workspace() as workspace:
            affected = []
            if table.partitions:
                buckets_df = workspace.store(buckets_df)
                periods = table.partitions_of(
                    buckets_df.select("first_second").toDF("next_second")
                )
                affected = [
                    name
                    for name in table.partitions
                    if periods and name >= min(periods)
                ]
            intervals_df = table.read(affected).unionByName(
                buckets_df, allowMissingColumns=True
            )
            table.replace(affected, self._unite(intervals_df), batch_id)

    def read(self) -> DataFrame:
        return self.stored.read().select(
            "location",
            from_epoch_seconds("first_second").alias("spell_start"),
            from_epoch_seconds("last_second").alias("spell_end"),
            "line_count",
            "total_sales",
            "silence_before",
        )

    def _unite(self, intervals_df: DataFrame) -> DataFrame:
        """Merge stored sessions and new time buckets that overlap or are within the maximum gap."""
        window = Window.partitionBy("location").orderBy("first_second")
        max_prev_end = F.max("last_second").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_session = F.col("first_second") - max_prev_end > self._max_pause
        # The first session read keeps its stored gap because its predecessor is unchanged.
        gap_seconds = F.col("first_second") - F.lag("last_second").over(window)
        return (
            intervals_df.withColumn("follows_pause", is_new_session)
            .withColumn("spell_no", F.count_if("follows_pause").over(window))
            .groupBy("location", "spell_no")
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                F.sum("line_count").alias("line_count"),
                F.sum("total_sales").alias("total_sales"),
                F.min_by("silence_before", "first_second").alias("silence_before"),
            )
            .withColumns(
                {
                    "silence_before": F.coalesce(gap_seconds, "silence_before"),
                    "next_second": F.lead("first_second").over(window),
                }
            )
        )
