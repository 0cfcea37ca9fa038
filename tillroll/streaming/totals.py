"""Live tables of additive aggregates: each micro-batch's sums are merged into the stored totals."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES, RICE_BALL_CATEGORY
from tillroll.functions.dates import (
    Period,
    from_epoch_seconds,
    has_valid_sale_time,
    has_valid_weekday,
    period_start,
    sale_month,
    sale_epoch_seconds,
)
from tillroll.functions.measures import in_categories, safe_divide, revenue
from tillroll.operators import (
    add_up,
    conditional_totals,
    filter_categories,
    require,
    with_weekday_label,
)
from tillroll.plans.reports.standing import DAILY_SALES_KEY
from tillroll.sinks.versioned import NULL_PARTITION
from tillroll.streaming.live_table import LiveTable


class LiveDailySales(LiveTable):
    """Daily revenue in ``categories`` for the stores in the static lookup table ``labels_df``."""

    _KEY = ("label", *DAILY_SALES_KEY, "weekday_label")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels_df: DataFrame,
        categories: Iterable[str] = NUTRITION_CATEGORIES,
    ):
        schema = """label string, location string, sale_date date, weekday int,
            weekday_label string, holiday_flag string, sales bigint"""
        super().__init__(spark, path, schema, sale_month())
        self._labels = labels_df
        self._categories = list(categories)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_categories(_filter_dated_sales(stream_df), self._categories)
            .select(*DAILY_SALES_KEY, revenue().alias("sales"))
            .fillna({"holiday_flag": ""})
            .transform(with_weekday_label)
            .join(self._labels, "location")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = batch_df.groupBy(*self._KEY).agg(F.sum("sales").alias("sales"))
        self.stored.merge(daily_df, partial(add_up, key=self._KEY), batch_id)


class LiveWeekdayShares(LiveTable):
    """Revenue share of ``categories`` per store and date, alongside the share for that weekday.

    A new line changes the weekday share for all of its store's dates with that weekday. That share
    is therefore stored once, in rows with a null date, and joined to the daily rows on read. Each
    batch rewrites those rows and the affected ``period`` partitions in a single commit.
    """

    _KEY = ("location", "sale_date", "weekday")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        categories: Iterable[str] = NUTRITION_CATEGORIES,
        period: Period = "week",
    ):
        schema = (
            "location string, sale_date date, weekday int, part bigint, total bigint"
        )
        super().__init__(
            spark, path, f"{schema}, share double", period_start("sale_date", period)
        )
        self._categories = list(categories)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_target = in_categories(self._categories).alias("is_target")
        return _filter_dated_sales(stream_df).select(
            *self._KEY, revenue().alias("amount"), is_target
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        daily_df = conditional_totals(batch_df, self._KEY, "amount", "is_target")
        rollup_df = daily_df.withColumn(
            "sale_date", F.explode(F.array("sale_date", F.lit(None)))
        )
        self.stored.merge(rollup_df, self._revise, batch_id)

    def read(self) -> DataFrame:
        join_keys = ["location", "weekday"]
        weekday_shares_df = self.stored.read([NULL_PARTITION]).select(
            *join_keys, "share"
        )
        return (
            require(self.stored.read(), "sale_date")
            .join(
                weekday_shares_df.withColumnRenamed("share", "weekday_share"), join_keys
            )
            .select(*self._KEY, F.col("share").alias("daily_share"), "weekday_share")
        )

    def _revise(self, stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return add_up(stored_df, changes_df, self._KEY).withColumn(
            "share", safe_divide("part", "total")
        )


class LiveHourlyDemand(LiveTable):
    """Units sold per store in ``category`` over a one-hour window that slides every 15 minutes."""

    _KEY = ("location", "window_start", "window_end")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        category: str = RICE_BALL_CATEGORY,
        period: Period = "month",
    ):
        schema = """location string, window_start timestamp_ntz, window_end timestamp_ntz,
            units bigint"""
        super().__init__(spark, path, schema, period_start("window_start", period))
        self._category = category

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            require(
                filter_categories(stream_df, [self._category]), "location", "quantity"
            )
            .filter(has_valid_sale_time())
            .select(
                "location",
                from_epoch_seconds(sale_epoch_seconds()).alias("sold_at"),
                "quantity",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = (
            batch_df.groupBy(
                "location", F.window("sold_at", "60 minutes", "15 minutes")
            )
            .agg(F.sum("quantity").alias("units"))
            .select("location", "window.start", "window.end", "units")
            .toDF(*self._KEY, "units")
        )
        self.stored.merge(windowed_df, partial(add_up, key=self._KEY), batch_id)


def _filter_dated_sales(df: DataFrame) -> DataFrame:
    return require(df, "location", "sale_date", "unit_price", "quantity").filter(
        has_valid_weekday()
    )
