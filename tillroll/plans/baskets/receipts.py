"""Receipt-level aggregations. Lines missing a store, date or receipt number are excluded."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.measures import (
    in_categories,
    safe_divide,
    sum_or_zero,
    sum_where,
)
from tillroll.functions.text import is_non_empty
from tillroll.operators import first_deliveries, require, with_target_flag
from tillroll.schema import RECEIPT_KEY


def filter_purchases(lines: DataFrame) -> DataFrame:
    """Keep lines with a complete receipt key and a positive quantity."""
    return require(lines, *RECEIPT_KEY).filter(F.col("quantity") > 0)


def aggregate_receipts(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute ``line_count``, ``total_sales`` and any additional ``aggregates`` per receipt."""
    return (
        require(lines, *RECEIPT_KEY)
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero("line_total").alias("total_sales"),
            *aggregates,
        )
    )


def summarise_receipts(
    feed: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Deduplicate lines and compute each receipt's size, total value and sales in ``categories``."""
    deliveries = with_target_flag(feed, categories).select(
        "line_id",
        "received_at",
        *RECEIPT_KEY,
        "jan_code",
        "quantity",
        "line_total",
        "is_target",
    )
    receipts = aggregate_receipts(
        first_deliveries(deliveries),
        F.count_distinct(F.when(is_non_empty("jan_code"), F.col("jan_code"))).alias(
            "product_count"
        ),
        sum_or_zero("quantity").alias("units"),
        sum_where("is_target", "line_total").alias("target_sales"),
        (F.count_if(F.col("quantity") < 0) > 0).alias("has_return"),
    )
    size_cols = ["line_count", "product_count", "units"]
    return receipts.select(
        *RECEIPT_KEY, *size_cols, "total_sales", "target_sales", "has_return"
    )


def compare_baskets(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compare the count and mean value of receipts with and without ``categories`` per store."""
    has_target = F.col("has_target")
    receipt_value = F.col("total_sales")
    return (
        aggregate_receipts(lines, has_purchase_in(categories).alias("has_target"))
        .groupBy("location")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if(has_target).alias("target_receipts"),
            safe_divide(F.count_if(has_target), F.count("*")).alias("attach_rate"),
            F.avg(F.when(has_target, receipt_value)).alias("mean_value_with"),
            F.avg(F.when(~has_target, receipt_value)).alias("mean_value_without"),
        )
    )


def has_purchase_in(categories: Iterable[str]) -> Column:
    """Return an aggregate that is true if any line in ``categories`` has a positive quantity."""
    return F.count_if(in_categories(categories) & (F.col("quantity") > 0)) > 0
