"""The standing reports, implemented as lazy transformations of typed sale lines.

Each report scans its input once and shuffles only partial aggregates. Two measures are used
intentionally: a store's total sales use the stored ``line_total``, whereas prices and daily metrics
use revenue (price times quantity). Returns are negative and reduce the totals.

The ``amount`` argument names a column of summed revenue, for running a report on pre-aggregated
rows that have no single unit price.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.defaults import (
    MAIN_LOCATION,
    NUTRITION_CATEGORIES,
    REPORT_LOCATIONS,
    RICE_BALL_CATEGORY,
)
from tillroll.functions.measures import (
    in_categories,
    legacy_weight,
    safe_divide,
    revenue,
    rounded_ratio,
    sum_or_zero,
    sum_where,
    to_wide_decimal,
    wrap_int32,
)
from tillroll.operators import (
    filter_categories,
    filter_locations,
    nested_share,
    share_of_total,
    with_nested_shares,
    with_weekday_label,
)

DAILY_SALES_KEY = ("location", "sale_date", "weekday", "holiday_flag")
DAILY_SALES_COLUMNS = (
    "location",
    "sale_date",
    "weekday",
    "weekday_label",
    "holiday_flag",
    "sales",
)


def category_units(lines: DataFrame, category: str = RICE_BALL_CATEGORY) -> DataFrame:
    """Sum the ``units`` sold in one category. The result is empty if no lines match."""
    return _units_by(filter_categories(lines, [category]), "category_name")


def category_units_by_item(
    lines: DataFrame, category: str = RICE_BALL_CATEGORY
) -> DataFrame:
    """Sum the ``units`` sold per ``item_name`` in one category."""
    return _units_by(filter_categories(lines, [category]), "item_name")


def average_unit_price(
    lines: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    amount: str | None = None,
) -> DataFrame:
    """Compute each store's ``avg_unit_price`` in the given categories.

    The average is weighted by quantity and rounded to two decimal places.
    """
    sales = _revenue(amount)
    avg_price = rounded_ratio(
        F.sum(to_wide_decimal(sales)), sum_where(sales.isNotNull(), "quantity")
    )
    grouped_by_store = filter_categories(lines, categories).groupBy("location")
    return grouped_by_store.agg(avg_price.alias("avg_unit_price"))


def daily_sales(
    lines: DataFrame,
    location: str = MAIN_LOCATION,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
) -> DataFrame:
    """Compute one store's daily revenue in the given categories, as ``sales``.

    The weekday and holiday flag come from the POS records, so a date with conflicting values
    produces multiple rows. Dates with no lines in the categories are omitted.
    """
    return _aggregate_daily_sales(lines, [location], categories, revenue())


def daily_sales_by_location(
    lines: DataFrame,
    locations: Mapping[str, str] = REPORT_LOCATIONS,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    amount: str | None = None,
) -> DataFrame:
    """Compute ``daily_sales`` per store in one scan; ``locations`` maps each to its ``label``."""
    label_map = F.map_from_arrays(
        F.lit(list(locations)), F.lit(list(locations.values()))
    )
    label = F.try_element_at(label_map.cast("map<string,string>"), "location")
    daily_totals = _aggregate_daily_sales(
        lines, locations, categories, _revenue(amount)
    )
    return daily_totals.select(label.alias("label"), "*")


def total_sales_by_location(lines: DataFrame) -> DataFrame:
    """Compute each store's ``total_sales`` across all categories."""
    return lines.groupBy("location").agg(sum_or_zero("line_total").alias("total_sales"))


def sales_share_by_location(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute each store's sales in the given categories, total sales and resulting ``share``."""
    shares = share_of_total(
        lines, ["location"], "line_total", in_categories(categories)
    )
    return shares.withColumnsRenamed({"part": "target_sales", "total": "total_sales"})


def daily_weekday_share(
    lines: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    as_coded: bool = False,
    amount: str | None = None,
) -> DataFrame:
    """Compute the given categories' daily and weekday revenue shares per store and date.

    ``weekday_share`` is pooled over all of the store's dates with the same stored weekday.

    ``as_coded`` reproduces the legacy calculation for reconciliation. The legacy daily share
    weights lines by price squared times quantity and wraps both sums to 32 bits, so it is not a
    true revenue share and may be negative or above 1. The legacy weekday share wraps each line's
    revenue, but not the sums.
    """
    weekday_keys = ["location", "weekday"]
    if as_coded:
        totals = compute_legacy_day_totals(lines, categories, wrap_revenue=True)
        shares = with_nested_shares(totals, weekday_keys)
        daily_share = legacy_share()
    else:
        sales = to_wide_decimal(_revenue(amount))
        shares = nested_share(
            lines, weekday_keys, ["sale_date"], sales, in_categories(categories)
        )
        daily_share = F.col("inner_share")
    return shares.select(
        "location",
        "sale_date",
        "weekday",
        daily_share.alias("daily_share"),
        F.col("outer_share").alias("weekday_share"),
    )


def compute_legacy_day_totals(
    lines: DataFrame, categories: Iterable[str], wrap_revenue: bool = False
) -> DataFrame:
    """Compute the exact sums for the legacy daily share per store, date and stored weekday.

    ``target_weight`` and ``total_weight`` are the sums before 32-bit wraparound, ``part`` and
    ``total`` are target and total revenue, and ``max_unit_price`` is the highest price. With
    ``wrap_revenue``, each line's revenue is wrapped to 32 bits before aggregation.
    """
    amount = to_wide_decimal(wrap_int32(revenue()) if wrap_revenue else revenue())
    is_target = in_categories(categories)
    return lines.groupBy("location", "sale_date", "weekday").agg(
        sum_where(is_target, legacy_weight()).alias("target_weight"),
        sum_or_zero(legacy_weight()).alias("total_weight"),
        sum_where(is_target, amount).alias("part"),
        sum_or_zero(amount).alias("total"),
        F.max("unit_price").alias("max_unit_price"),
    )


def legacy_share() -> Column:
    """Return the legacy daily share expression for the output of ``compute_legacy_day_totals``."""
    return safe_divide(wrap_int32("target_weight"), wrap_int32("total_weight"))


def _revenue(amount: str | None) -> Column:
    return F.col(amount) if amount else revenue()


def _units_by(lines: DataFrame, key: str) -> DataFrame:
    return lines.groupBy(key).agg(sum_or_zero("quantity").alias("units"))


def _aggregate_daily_sales(
    lines: DataFrame, locations: Iterable[str], categories: Iterable[str], sales: Column
) -> DataFrame:
    return (
        lines.transform(filter_locations, locations)
        .transform(filter_categories, categories)
        .groupBy(*DAILY_SALES_KEY)
        .agg(sum_or_zero(to_wide_decimal(sales)).cast("bigint").alias("sales"))
        .transform(with_weekday_label)
        .select(*DAILY_SALES_COLUMNS)
    )
