"""Sales share of a set of target categories by location, time and buyer demographics."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.defaults import HOLIDAY_FLAG, NUTRITION_CATEGORIES
from tillroll.functions.dates import sale_month
from tillroll.functions.measures import in_categories, safe_divide, revenue
from tillroll.functions.text import area_type
from tillroll.operators import conditional_totals, nested_share, require, share_of_total
from tillroll.operators.joins import with_group_aggregates
from tillroll.storage.scratch import materialize

_SALES_COLUMN_ALIASES = {"part": "target_sales", "total": "total_sales"}


def compute_share_by_buyer(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute the categories' sales share by store, buyer sex and age, including null groups."""
    group_cols = ["location", "buyer_sex", "buyer_age"]
    return (
        require(lines, "location", "line_total")
        .transform(share_of_total, group_cols, "line_total", in_categories(categories))
        .withColumnsRenamed(_SALES_COLUMN_ALIASES)
    )


def compute_share_by_hour(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute the categories' revenue share per store and hour, along with the all-day share.

    Days flagged as holidays in the POS data are aggregated separately.
    """
    return (
        require(lines, "location", "unit_price", "quantity")
        .filter(F.col("hour").between(0, 23))
        .withColumn("is_holiday", F.col("holiday_flag").eqNullSafe(HOLIDAY_FLAG))
        .transform(
            nested_share,
            ["location", "is_holiday"],
            ["hour"],
            revenue(),
            in_categories(categories),
        )
        .withColumnsRenamed(
            {
                **_SALES_COLUMN_ALIASES,
                "inner_share": "hour_share",
                "outer_share": "all_day_share",
            }
        )
    )


def compare_share_with_area(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compare the categories' monthly sales share per store with its area type's pooled share.

    An area type can have any number of stores, so its totals are joined back to avoid a window.
    """
    monthly_sales = materialize(_aggregate_store_months(lines, categories))
    area_keys = ["sale_month", "area_type"]
    area_share = safe_divide(F.sum("part"), F.sum("total")).alias("area_share")
    return with_group_aggregates(
        monthly_sales, area_keys, area_share, spread_by="location"
    ).select(
        *area_keys,
        "location",
        safe_divide("part", "total").alias("location_share"),
        "area_share",
    )


def compute_subtotals(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute sales and the categories' share at each ``grain``: month, location, area and chain.

    The rollup duplicates every row once per grain, so lines are pre-aggregated by store and month.
    """
    grains = F.lit(["month", "location", "area", "chain"])
    rollup_cols = ["area_type", "location", "sale_month"]
    return (
        _aggregate_store_months(lines, categories)
        .rollup(*rollup_cols)
        .agg(
            F.get(grains, F.bit_count(F.grouping_id())).alias("grain"),
            *(
                F.sum(name).alias(alias)
                for name, alias in _SALES_COLUMN_ALIASES.items()
            ),
        )
        .select("grain", *rollup_cols, *_SALES_COLUMN_ALIASES.values())
        .withColumn("share", safe_divide("target_sales", "total_sales"))
    )


def _aggregate_store_months(lines: DataFrame, categories: Iterable[str]) -> DataFrame:
    group_cols = ["location", sale_month()]
    return (
        require(lines, "location", "sale_date", "line_total")
        .transform(
            conditional_totals, group_cols, "line_total", in_categories(categories)
        )
        .select("*", area_type())
    )
