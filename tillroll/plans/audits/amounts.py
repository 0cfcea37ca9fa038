"""Audits of prices and totals."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import revenue, sum_where
from tillroll.operators.ranking import exact_quantiles
from tillroll.storage.scratch import materialize


def compute_revenue_differences(lines: DataFrame) -> DataFrame:
    """Reconcile recorded line totals with price times quantity, per store and category.

    A line with a null total, price or quantity counts as incomplete and is excluded from the sums.
    """
    difference = F.col("line_total") - revenue()
    return (
        lines.groupBy("location", "category_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(difference.isNull()).alias("incomplete_lines"),
            F.count_if(difference < 0).alias("lines_below"),
            F.count_if(difference > 0).alias("lines_above"),
            sum_where(difference.isNotNull(), revenue()).alias("priced_sales"),
            sum_where(difference.isNotNull(), "line_total").alias("charged_sales"),
        )
        .withColumn("difference", F.col("charged_sales") - F.col("priced_sales"))
    )


def find_price_outliers(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Return lines priced over ``factor`` times above or below their category's ``median_price``.

    Uses the unweighted lower median and skips categories whose median is not positive.
    All columns of ``lines`` are materialized for the two passes, so prune unused columns first.
    """
    lines = materialize(lines)
    with_medians = lines.join(compute_median_prices(lines), "category_name")
    return with_medians.filter(is_price_outlier(factor)).select(
        *lines.columns, "median_price"
    )


def compute_median_prices(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Return each category's lower ``median_price``, keeping only positive medians.

    For pre-aggregated input, the ``weight`` column gives the number of lines each row represents.
    """
    quantiles = {"median_price": Fraction(1, 2)}
    medians = exact_quantiles(lines, ["category_name"], "unit_price", quantiles, weight)
    return materialize(
        medians.filter(F.col("median_price") > 0).select("category_name", *quantiles)
    )


def is_price_outlier(factor: int = 10) -> Column:
    """Return whether a line is priced over ``factor`` times above or below its ``median_price``."""
    price = F.col("unit_price")
    median = F.col("median_price")
    return (price > median * factor) | (price * factor < median)
