"""Accuracy audits for legacy reports.

The legacy daily share weighted each line by price squared times quantity and used 32-bit sums.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.measures import wrap_int32
from tillroll.operators import with_nested_shares
from tillroll.plans.reports.standing import compute_legacy_day_totals, legacy_share


def find_overflow_days(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Return the store days on which a sum used by the legacy daily share overflowed 32 bits."""
    return (
        compute_legacy_day_totals(lines, categories)
        .select(
            "location",
            "sale_date",
            "weekday",
            "target_weight",
            "total_weight",
            wrap_int32("target_weight").alias("wrapped_target"),
            wrap_int32("total_weight").alias("wrapped_total"),
            "max_unit_price",
        )
        .filter("wrapped_target != target_weight OR wrapped_total != total_weight")
    )


def compute_share_errors(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute the absolute error of the legacy daily share against the revenue share per store.

    ``misleading_days`` counts days on which the two fall on opposite sides of the weekday baseline,
    so the legacy report showed a below-average day as above average or vice versa. Days on which
    either share is null are excluded.
    """
    reported = legacy_share()
    actual = F.col("inner_share")
    baseline = F.col("outer_share")
    error = F.abs(reported - actual)
    return (
        with_nested_shares(
            compute_legacy_day_totals(lines, categories), ["location", "weekday"]
        )
        .filter(error.isNotNull())
        .groupBy("location")
        .agg(
            F.count("*").alias("days"),
            F.count_if((reported - baseline) * (actual - baseline) < 0).alias(
                "misleading_days"
            ),
            F.avg(error).alias("mean_error"),
            F.max(error).alias("max_error"),
        )
    )
