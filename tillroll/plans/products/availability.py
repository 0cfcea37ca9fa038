"""Stockout detection and required stock levels."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.defaults import RICE_BALL_CATEGORY
from tillroll.functions.dates import iso_weekday, sale_month
from tillroll.functions.measures import bit_mask, in_categories, safe_divide, sum_where
from tillroll.functions.text import is_non_empty
from tillroll.operators import require
from tillroll.operators.ranking import exact_quantiles
from tillroll.storage.scratch import materialize

_STORE_PRODUCT_KEY = ("location", "jan_code")


def find_sales_gaps(lines: DataFrame, min_expected_days: float = 4) -> DataFrame:
    """Find gaps in a product's sales at an open store that are unusually long for its sales rate.

    ``silent_days`` counts the store's trading days between consecutive sales of the product.
    ``expected_selling_days`` is that count times the fraction of trading days on which the product
    sells there. A gap is reported if ``expected_selling_days`` is at least ``min_expected_days``.
    """
    ordered_window = Window.partitionBy(*_STORE_PRODUCT_KEY).orderBy("day_no")
    lifetime_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    selling_days = F.count("*").over(lifetime_window)
    lifetime_days = (
        F.max("day_no").over(lifetime_window)
        - F.min("day_no").over(lifetime_window)
        + 1
    )
    gap_days = F.lead("day_no").over(ordered_window) - F.col("day_no") - 1
    return (
        _get_selling_days(lines)
        .select(
            *_STORE_PRODUCT_KEY,
            F.col("sale_date").alias("last_sold"),
            F.lead("sale_date").over(ordered_window).alias("next_sold"),
            gap_days.cast("int").alias("silent_days"),
            (gap_days * selling_days / lifetime_days).alias("expected_selling_days"),
        )
        .filter(F.col("expected_selling_days") >= min_expected_days)
    )


def compute_stock_levels(
    lines: DataFrame,
    category: str = RICE_BALL_CATEGORY,
    service_level: Fraction = Fraction(9, 10),
) -> DataFrame:
    """Compute a category's required daily stock per store and calendar weekday.

    ``stock_units`` is the minimum that would have met demand on ``service_level`` of the store's
    trading days, including days with no sales in the category. Returns are not added back to stock.
    """
    daily_units = (
        require(lines, "location", "sale_date")
        .filter(F.col("quantity") > 0)
        .groupBy("location", "sale_date")
        .agg(sum_where(in_categories([category]), "quantity").alias("units"))
        .withColumn("weekday", iso_weekday("sale_date"))
    )
    group_keys = ["location", "weekday"]
    quantiles = {"stock_units": service_level, "max_units": Fraction(1)}
    return exact_quantiles(
        daily_units, group_keys, "units", quantiles, sums={"sold": F.col("units")}
    ).select(
        *group_keys,
        F.col("total_weight").alias("trading_days"),
        safe_divide("sold", "total_weight").alias("mean_units"),
        *quantiles,
    )


def _get_selling_days(lines: DataFrame) -> DataFrame:
    """Return the sale dates per store and product, with the store's trading day index as ``day_no``.

    Each month's dates are packed into a bitmask and unpacked after the last shuffle.
    """
    monthly_masks = materialize(
        require(lines, "location", "sale_date")
        .filter(is_non_empty("jan_code") & (F.col("quantity") > 0))
        .groupBy(*_STORE_PRODUCT_KEY, sale_month())
        .agg(F.bit_or(bit_mask(F.dayofmonth("sale_date"))).alias("sold"))
    )
    preceding_window = Window.partitionBy("location").orderBy("sale_month")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    trading_calendars = materialize(
        monthly_masks.groupBy("location", "sale_month")
        .agg(F.bit_or("sold").alias("open"))
        .withColumn(
            "days_before",
            F.zeroifnull(F.sum(F.bit_count("open")).over(preceding_window)),
        )
    )
    day = F.col("day")
    day_no = F.col("days_before") + F.bit_count(
        F.col("open").bitwiseAND(bit_mask(day) - 1)
    )
    return (
        monthly_masks.join(trading_calendars, ["location", "sale_month"])
        .repartition(*_STORE_PRODUCT_KEY)
        .withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(31))))
        .filter(F.getbit("sold", day) == 1)
        .select(*_STORE_PRODUCT_KEY, F.date_add("sale_month", day - 1), day_no)
        .toDF(*_STORE_PRODUCT_KEY, "sale_date", "day_no")
    )
