"""Expected store demand and daily sales forecasts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.dates import SATURDAY, SUNDAY, iso_weekday
from tillroll.functions.measures import safe_divide
from tillroll.functions.text import area_type
from tillroll.operators import require, with_holiday
from tillroll.operators.holdout import split_last_days
from tillroll.operators.raking import with_fitted_values
from tillroll.plans.sales.trends import aggregate_store_days
from tillroll.storage.scratch import materialize

# Shrinkage strength: the expected sales, in yen, at which a factor and its prior get equal weight.
_PRIOR_SALES = 20_000.0


def compute_like_for_like(lines: DataFrame) -> DataFrame:
    """Compare each store's daily ``units`` with the value expected from store and date effects.

    Both effects are fitted jointly on trading days only, so an opening or closure is not mistaken
    for a change in demand. ``performance`` is the ratio of actual to expected units.
    """
    daily_units = (
        require(lines, "location", "sale_date")
        .filter(F.col("quantity") > 0)
        .groupBy("location", "sale_date")
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        with_fitted_values(daily_units, "location", "sale_date", "units")
        .withColumnRenamed("fitted", "expected_units")
        .withColumn("performance", safe_divide("units", "expected_units"))
    )


def backtest_forecast(
    lines: DataFrame,
    holidays: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    horizon_days: int = 14,
) -> DataFrame:
    """Hold out the last ``horizon_days`` and return forecast and actual sales per store and day."""
    history, holdout = split_last_days(
        aggregate_store_days(lines, categories), "sale_date", horizon_days
    )
    return forecast_store_sales(
        history, holdout.withColumnRenamed("sales", "actual_sales"), holidays
    )


def forecast_store_sales(
    history: DataFrame, target_days: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add ``baseline_sales`` and ``forecast_sales`` to each store and date in ``target_days``.

    The baseline is the store's mean ``sales`` in ``history``; stores with no history are dropped.
    The forecast scales it by a factor for the area type and day type. It estimates the median,
    which minimises absolute error and falls below the mean when sales are sparse.
    """
    sales_stats = materialize(
        _with_day_type(history, holidays)
        .groupBy("location", area_type(), "day_type")
        .agg(
            F.count("*").alias("days"),
            F.sum("sales").alias("sales"),
            F.var_samp("sales").alias("variance"),
        )
    )
    store_window = Window.partitionBy("location")
    sales_stats = sales_stats.withColumn(
        "baseline_sales",
        F.sum("sales").over(store_window) / F.sum("days").over(store_window),
    )
    # The variance-to-mean ratio approximates one purchase's value. Its median is robust to rare bulk orders.
    dispersion = sales_stats.select(
        F.percentile_approx(
            safe_divide(F.col("variance") * F.col("days"), "sales"), 0.5
        )
    ).scalar()
    mean = F.col("baseline_sales") * F.coalesce("factor", F.lit(1.0))
    return (
        _with_day_type(target_days, holidays)
        .join(
            sales_stats.select("location", "area_type", "baseline_sales").distinct(),
            "location",
        )
        .join(_estimate_day_factors(sales_stats), ["area_type", "day_type"], "left")
        .withColumn("dispersion", F.greatest(dispersion, F.lit(0.0)))
        .select(
            *target_days.columns,
            "baseline_sales",
            _gamma_median(mean, F.col("dispersion")).alias("forecast_sales"),
        )
    )


def _with_day_type(store_days: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``day_type``: the ISO weekday, with holidays treated as Sundays."""
    day_type = F.when(F.col("is_holiday"), SUNDAY).otherwise(iso_weekday("sale_date"))
    return with_holiday(store_days, holidays).withColumn("day_type", day_type)


def _estimate_day_factors(sales_stats: DataFrame) -> DataFrame:
    """Estimate the ratio of actual to baseline sales per area type and day type.

    Sparse groups shrink towards the area type's working-day or rest-day factor, which shrinks towards 1.
    """

    def shrink_ratio(sales: Column, expected: Column, prior: Column) -> Column:
        return (sales + _PRIOR_SALES * prior) / (expected + _PRIOR_SALES)

    pooled_window = Window.partitionBy("area_type", F.col("day_type") >= SATURDAY)
    pooled_factor = shrink_ratio(
        F.sum("sales").over(pooled_window),
        F.sum("expected").over(pooled_window),
        F.lit(1.0),
    )
    return (
        sales_stats.filter(F.col("baseline_sales") > 0)
        .groupBy("area_type", "day_type")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(F.col("baseline_sales") * F.col("days")).alias("expected"),
        )
        .withColumn(
            "factor", shrink_ratio(F.col("sales"), F.col("expected"), pooled_factor)
        )
        .select("area_type", "day_type", "factor")
    )


def _gamma_median(mean: Column, dispersion: Column) -> Column:
    """Return the Wilson-Hilferty approximation of a gamma distribution's median, floored at 0."""
    shrinkage = F.greatest(1 - dispersion / (9 * mean), F.lit(0.0)) ** 3
    return F.when(mean > 0, mean * shrinkage).otherwise(0.0)
