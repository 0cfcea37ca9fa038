"""Audits of calendar flags, missing days and receipts, and late-arriving data."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.defaults import HOLIDAY_FLAG
from tillroll.functions.dates import iso_weekday, sale_epoch_seconds, to_epoch_seconds
from tillroll.functions.measures import bit_mask, sum_where
from tillroll.functions.text import clean_location, parse_int32
from tillroll.operators import first_deliveries, require, with_holiday
from tillroll.operators.ranking import exact_quantiles
from tillroll.storage.scratch import materialize

_STORE_DAY_KEY = ("location", "sale_date")


def find_calendar_mismatches(lines: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return store days with lines whose weekday or holiday flag does not match the calendar."""
    flag = F.when(F.col("is_holiday"), HOLIDAY_FLAG).otherwise("")
    weekday = iso_weekday("sale_date")
    expected_cols = [weekday.alias("expected_weekday"), flag.alias("expected_flag")]
    return (
        require(lines, *_STORE_DAY_KEY)
        .groupBy(*_STORE_DAY_KEY, "weekday", "holiday_flag")
        .count()
        .transform(with_holiday, holidays)
        .groupBy(*_STORE_DAY_KEY, *expected_cols)
        .agg(
            F.sum("count").alias("line_count"),
            sum_where(~weekday.eqNullSafe(F.col("weekday")), "count").alias(
                "wrong_weekday_lines"
            ),
            sum_where(~flag.eqNullSafe(F.col("holiday_flag")), "count").alias(
                "wrong_flag_lines"
            ),
        )
        .filter("wrong_weekday_lines > 0 OR wrong_flag_lines > 0")
    )


def find_trading_day_gaps(lines: DataFrame) -> DataFrame:
    """Return each store's date ranges with no sale lines, within the chain's overall date range.

    ``kind`` is before_first, between or after_last. Gaps are derived from consecutive trading days,
    so no date spine is generated and an extreme outlier date adds no cost.
    """
    store_days = materialize(
        require(lines, *_STORE_DAY_KEY).select(*_STORE_DAY_KEY).distinct()
    )
    store_window = Window.partitionBy("location").orderBy("sale_date")
    day = F.col("sale_date")
    prev_day = F.col("previous")
    next_day = F.col("following")

    def make_gap(start: Column, end: Column, kind: str) -> Column:
        return F.struct(
            start.alias("gap_start"), end.alias("gap_end"), F.lit(kind).alias("kind")
        )

    gap_before = F.when(
        prev_day.isNull(), make_gap(F.col("span_start"), day - 1, "before_first")
    )
    gap_after = F.when(
        next_day.isNull(), make_gap(day + 1, F.col("span_end"), "after_last")
    ).otherwise(make_gap(day + 1, next_day - 1, "between"))
    return (
        store_days.withColumns(
            {
                "previous": F.lag(day).over(store_window),
                "following": F.lead(day).over(store_window),
                "span_start": store_days.select(F.min(day)).scalar(),
                "span_end": store_days.select(F.max(day)).scalar(),
            }
        )
        .select("location", F.inline(F.array(gap_before, gap_after)))
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") > 0)
        .select("location", "gap_start", "gap_end", "gap_days", "kind")
    )


def missing_receipts(lines: DataFrame) -> DataFrame:
    """Return the store days with fewer ``receipts`` than their ``last_receipt_no``.

    Tills number each day's receipts from 1, so any shortfall is receipts that never arrived or lack
    a store, date or number. Receipts missing after the highest received number cannot be detected.
    Store names are normalised so that a receipt under a misspelt name is not reported as missing.
    """
    receipt_no = F.col("receipt_no")

    def merge_bitmaps(df: DataFrame) -> DataFrame:
        return df.groupBy(*_STORE_DAY_KEY, "block").agg(
            F.bit_or("seen").alias("seen"), F.max(receipt_no).alias("receipt_no")
        )

    return (
        require(lines, *_STORE_DAY_KEY)
        .withColumn("receipt_no", parse_int32(F.col("receipt_id")))
        .filter(receipt_no > 0)
        # Pack each block of 64 consecutive receipt numbers into one bitmap to reduce shuffle size.
        .withColumns(
            {"block": F.shiftright(receipt_no, 6), "seen": bit_mask(receipt_no)}
        )
        .transform(merge_bitmaps)
        .withColumn("location", clean_location())
        .transform(merge_bitmaps)
        .groupBy(*_STORE_DAY_KEY)
        .agg(
            F.sum(F.bit_count("seen")).alias("receipts"),
            F.max(receipt_no).alias("last_receipt_no"),
        )
        .withColumn("missing_receipts", F.col("last_receipt_no") - F.col("receipts"))
        .filter(F.col("missing_receipts") > 0)
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Compute the exact median, p99 and maximum sale-to-arrival delay per store, in seconds.

    Only the first delivery of each line is used. ``late_lines`` counts lines received after their
    sale date.
    """
    deliveries = feed.select(
        "line_id",
        "received_at",
        "location",
        (to_epoch_seconds("received_at") - sale_epoch_seconds()).alias("delay"),
        (F.col("received_at").cast("date") > F.col("sale_date")).alias("is_late"),
    )
    lines = require(first_deliveries(deliveries), "location", "delay")
    quantiles = {
        "median_delay": Fraction(1, 2),
        "p99_delay": Fraction(99, 100),
        "max_delay": Fraction(1),
    }
    sum_exprs = {"late_lines": F.col("is_late").cast("int")}
    return exact_quantiles(
        lines, ["location"], "delay", quantiles, sums=sum_exprs
    ).select(
        "location", F.col("total_weight").alias("line_count"), "late_lines", *quantiles
    )
