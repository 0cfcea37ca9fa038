"""Price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_week
from tillroll.functions.measures import safe_divide
from tillroll.operators import require, weighted_mean
from tillroll.plans.products.prices import priced_sales

# Below this sum of squared deviations in log price, a category's prices are treated as constant.
_MIN_PRICE_VARIATION = 1e-6


def estimate_elasticities(lines: DataFrame) -> DataFrame:
    """Estimate each category's percentage change in weekly units for a 1% price increase.

    Elasticity is the least-squares slope of log units on log price, with one observation per product
    and week. Each product has its own intercept, so only within-product price variation contributes.
    """
    log_units = F.log("units")
    log_price = F.log("price")
    price_variation = F.sum("variation")
    slope = F.round(safe_divide(F.sum("covariation"), price_variation), 6)
    return (
        _aggregate_product_periods(lines.withColumn("sale_date", sale_week()))
        .groupBy("category_name", "jan_code")
        .agg(
            F.count("*").alias("weeks"),
            F.regr_sxx(log_units, log_price).alias("variation"),
            F.regr_sxy(log_units, log_price).alias("covariation"),
        )
        .groupBy("category_name")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("weeks").alias("observations"),
            F.when(price_variation >= _MIN_PRICE_VARIATION, slope).alias("elasticity"),
        )
    )


def _aggregate_product_periods(lines: DataFrame) -> DataFrame:
    """Aggregate ``units`` and weighted mean ``price`` by category, product and ``sale_date`` across stores."""
    group_keys = ["category_name", "jan_code", "sale_date"]
    mean_prices = weighted_mean(
        require(priced_sales(lines), *group_keys), group_keys, "unit_price", "quantity"
    )
    return mean_prices.select(
        *group_keys, F.col("total_weight").alias("units"), F.col("mean").alias("price")
    )
