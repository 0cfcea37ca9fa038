"""Live tables that deduplicate sale lines, keeping the earliest delivery of each."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.dates import Period, period_start
from tillroll.functions.measures import in_categories, revenue, rounded_ratio
from tillroll.operators import add_up, require
from tillroll.schema import RECEIPT_KEY
from tillroll.sinks.versioned import VersionedTable
from tillroll.streaming.deliveries import DeliveryLog
from tillroll.streaming.live_table import LiveTable

_RECEIPT_SUMS = ("line_count", "total_sales")


class LiveAveragePrices(LiveTable):
    """Units sold, revenue and average unit price per store for ``categories``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: Iterable[str] = NUTRITION_CATEGORIES,
    ):
        totals_schema = "location string, units bigint, sales bigint"
        super().__init__(
            spark, path, f"{totals_schema}, line_count bigint, avg_unit_price double"
        )
        self._log = DeliveryLog(spark, f"{path}/deliveries", totals_schema)
        self._categories = list(categories)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Log excluded lines too, with null details: a redelivery may have a different category.
        is_target = in_categories(self._categories) & revenue().isNotNull()
        details = {
            "location": F.col("location"),
            "units": F.col("quantity"),
            "sales": revenue(),
        }
        detail_cols = (
            F.when(is_target, value).alias(name) for name, value in details.items()
        )
        return stream_df.select("line_id", "received_at", *detail_cols)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = (
            require(self._log.record(batch_df, batch_id), "location")
            .groupBy("location")
            .agg(
                F.sum("sign").alias("line_count"),
                *(
                    F.sum(F.col("sign") * F.col(name)).alias(name)
                    for name in ("units", "sales")
                ),
            )
        )
        self.stored.merge(changes_df, self._revise, batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("line_count")

    @staticmethod
    def _revise(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        totals_df = add_up(stored_df, changes_df, ["location"]).filter(
            F.col("line_count") > 0
        )
        return totals_df.withColumn("avg_unit_price", rounded_ratio("sales", "units"))


class LiveLargeReceipts(LiveTable):
    """Receipts flagged for review, totalling at least ``large_sale`` or at most ``large_refund``.

    Running totals are partitioned by sale ``period``, with one row per receipt and ``received_at``.
    This grain allows the latest arrival time to be recomputed when a delivery is retracted. Each
    batch updates the totals and recomputes the flagged receipts for the affected partitions.
    """

    _ARRIVAL = (*RECEIPT_KEY, "received_at")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        large_sale: int = 10_000,
        large_refund: int = -1_000,
        period: Period = "week",
    ):
        schema = """location string, sale_date date, receipt_id string, line_count bigint,
            total_sales bigint"""
        partition = period_start("sale_date", period)
        super().__init__(
            spark, path, f"{schema}, completed_at timestamp_ntz, kind string", partition
        )
        self._log = DeliveryLog(spark, f"{path}/deliveries", schema)
        self._arrivals = VersionedTable(
            spark, f"{path}/receipts", f"{schema}, received_at timestamp_ntz", partition
        )
        self._large_sale = large_sale
        self._large_refund = large_refund

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "line_id",
            *self._ARRIVAL,
            F.lit(1).cast("bigint").alias("line_count"),
            F.zeroifnull("line_total").alias("total_sales"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.stored.has_reached(batch_id):
            return
        signed_cols = (
            (F.col("sign") * F.col(name)).alias(name) for name in _RECEIPT_SUMS
        )
        changes_df = require(self._log.record(batch_df, batch_id), *RECEIPT_KEY)
        self._arrivals.merge(
            changes_df.select(*self._ARRIVAL, *signed_cols), self._add, batch_id
        )
        affected = self.stored.partitions_of(changes_df)
        self.stored.replace(
            affected, self._large_receipts(self._arrivals.read(affected)), batch_id
        )

    def _add(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return add_up(stored_df, changes_df, self._ARRIVAL).filter(
            F.col("line_count") > 0
        )

    def _large_receipts(self, arrivals_df: DataFrame) -> DataFrame:
        total = F.col("total_sales")
        kind = F.when(total >= self._large_sale, "large_sale").when(
            total <= self._large_refund, "large_refund"
        )
        sum_cols = (F.sum(name).alias(name) for name in _RECEIPT_SUMS)
        completed_at = F.max("received_at").alias("completed_at")
        receipts_df = arrivals_df.groupBy(*RECEIPT_KEY).agg(*sum_cols, completed_at)
        return require(receipts_df.withColumn("kind", kind), "kind")
