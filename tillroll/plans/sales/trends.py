"""Sales trends. Windows run over daily or monthly aggregates, so the date range bounds their size."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.dates import has_valid_weekday, sale_month
from tillroll.functions.measures import in_categories, safe_divide, revenue, sum_where
from tillroll.operators import (
    conditional_totals,
    require,
    with_holiday,
    with_nested_shares,
)


def aggregate_store_days(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Sum the categories' revenue as ``sales`` for each store and date with at least one sale."""
    return (
        require(lines, "location", "sale_date", "unit_price", "quantity")
        .groupBy("location", "sale_date")
        .agg(sum_where(in_categories(categories), revenue()).alias("sales"))
    )


def compute_holiday_uplift(
    lines: DataFrame,
    holidays: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
) -> DataFrame:
    """Compute each store's ratio of holiday to non-holiday mean daily revenue in the categories.

    Holidays come from the calendar, not the POS holiday flag. Days with no sales are excluded.
    """
    is_holiday = F.col("is_holiday")
    return (
        with_holiday(aggregate_store_days(lines, categories), holidays)
        .groupBy("location")
        .agg(
            F.count_if(is_holiday).alias("holiday_days"),
            F.count_if(~is_holiday).alias("other_days"),
            F.avg(F.when(is_holiday, F.col("sales"))).alias("holiday_mean"),
            F.avg(F.when(~is_holiday, F.col("sales"))).alias("other_mean"),
        )
        .withColumn("uplift", safe_divide("holiday_mean", "other_mean"))
    )


def compute_daily_trend(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute gap-filled daily revenue per store, its 7-day moving average and month-to-date total."""
    store_window = Window.partitionBy("location").orderBy("sale_date")
    month_window = Window.partitionBy(
        "location", F.trunc("sale_date", "month")
    ).orderBy("sale_date")
    # Fill date gaps by expanding each row up to the day before the store's next sale date.
    fill_end_date = F.coalesce(F.lead("sale_date").over(store_window) - 1, "sale_date")
    return (
        aggregate_store_days(lines, categories)
        .select(
            "location", "sales", F.sequence("sale_date", fill_end_date).alias("dates")
        )
        .select(
            "location", "sales", F.posexplode("dates").alias("days_later", "sale_date")
        )
        .withColumn(
            "sales", F.when(F.col("days_later") == 0, F.col("sales")).otherwise(0)
        )
        .select(
            "location",
            "sale_date",
            "sales",
            F.avg("sales").over(store_window.rowsBetween(-6, 0)).alias("mean_7_days"),
            F.sum("sales").over(month_window).alias("month_to_date"),
        )
    )


def compute_category_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly sales and month-over-month ``growth`` per store and category."""
    window = Window.partitionBy("location", "category_name").orderBy("sale_month")
    is_consecutive = F.lag("sale_month").over(window) == F.add_months("sale_month", -1)
    prev_sales = F.col("previous_sales")
    return (
        require(lines, "location", "category_name", "sale_date", "line_total")
        .groupBy("location", "category_name", sale_month())
        .agg(F.sum("line_total").alias("sales"))
        .withColumn(
            "previous_sales", F.when(is_consecutive, F.lag("sales").over(window))
        )
        .withColumn(
            "growth",
            F.when(
                prev_sales > 0, safe_divide(F.col("sales") - prev_sales, prev_sales)
            ),
        )
    )


def find_outlier_days(
    lines: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    threshold: float = 3.0,
    min_days: int = 8,
) -> DataFrame:
    """Find days whose share is more than ``threshold`` standard deviations from the weekday share.

    Only days with positive revenue are used. Each store and weekday needs at least ``min_days``.
    """
    weekday_keys = ["location", "weekday"]
    day_keys = [*weekday_keys, "sale_date"]
    window = Window.partitionBy(*weekday_keys)
    share = F.col("daily_share")
    is_testable = (F.count("*").over(window) >= min_days) & (
        F.min(share).over(window) < F.max(share).over(window)
    )
    z_score = safe_divide(
        share - F.col("weekday_share"), F.stddev_samp(share).over(window)
    )
    return (
        require(lines, "location", "sale_date", "unit_price", "quantity")
        .filter(has_valid_weekday())
        .transform(conditional_totals, day_keys, revenue(), in_categories(categories))
        .filter(F.col("total") > 0)
        .transform(with_nested_shares, weekday_keys)
        .withColumnsRenamed(
            {"inner_share": "daily_share", "outer_share": "weekday_share"}
        )
        .withColumn("score", F.when(is_testable, z_score))
        .filter(F.abs("score") > threshold)
        .select(
            "location", "sale_date", "weekday", "daily_share", "weekday_share", "score"
        )
    )
