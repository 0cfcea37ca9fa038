"""Approximate aggregations using fixed-size sketches, built per task and merged after the shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_month
from tillroll.functions.text import is_non_empty
from tillroll.operators import require
from tillroll.plans.baskets.receipts import filter_purchases, aggregate_receipts
from tillroll.schema import RECEIPT_KEY


def build_receipt_sketches(lines: DataFrame, precision: int = 15) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of distinct receipts per category and month.

    At the default ``precision``, each sketch uses at most 32 KiB and has a standard error of 0.6%.
    """
    return (
        require(filter_purchases(lines), "category_name")
        .groupBy("category_name", sale_month())
        .agg(F.hll_sketch_agg(F.xxhash64(*RECEIPT_KEY), precision).alias("sketch"))
    )


def estimate_set_reach(sketches: DataFrame, category_sets: DataFrame) -> DataFrame:
    """Estimate the monthly number of distinct receipts containing any category in each set.

    Uses the output of ``build_receipt_sketches``, so new sets do not require scanning sale lines.
    """
    receipt_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        sketches.join(category_sets, "category_name")
        .groupBy("set_name", "sale_month")
        .agg(receipt_count.alias("estimated_receipts"))
    )


def estimate_receipt_value_quantiles(
    lines: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of receipt value per store.

    Each is an actual receipt value whose rank is off by at most ``rank_error`` times the store's
    receipt count.
    """
    quantiles = {"median_value": 0.5, "p90_value": 0.9, "p99_value": 0.99}
    values = F.percentile_approx(
        "total_sales", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        aggregate_receipts(lines)
        .groupBy("location")
        .agg(
            F.count("*").alias("receipts"),
            *(values[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def estimate_best_sellers(
    lines: DataFrame, min_share: float = 0.005, max_error: float = 0.0005
) -> DataFrame:
    """Find products on at least ``min_share`` of each month's lines using a frequent-items sketch.

    ``estimated_lines`` is off by at most ``max_error`` times ``month_lines``. To avoid false
    negatives, the result may include products with a share as low as ``min_share - 2 * max_error``.
    """
    # A sketch with m counters has an error of at most 3.5 / m times the line count.
    num_counters = math.ceil(3.5 / max_error)
    share_threshold = min_share - max_error
    max_items = math.ceil(1 / (share_threshold - max_error))
    top_k = F.call_function(
        "approx_top_k", F.col("jan_code"), F.lit(max_items), F.lit(num_counters)
    )
    return (
        require(lines, "sale_date")
        .filter(is_non_empty("jan_code") & (F.col("quantity") > 0))
        .groupBy(sale_month())
        .agg(F.count("*").alias("month_lines"), top_k.alias("top"))
        .select(
            "sale_month",
            "month_lines",
            F.inline("top").alias("jan_code", "estimated_lines"),
        )
        .filter(F.col("estimated_lines") >= share_threshold * F.col("month_lines"))
        .select("sale_month", "jan_code", "month_lines", "estimated_lines")
    )
