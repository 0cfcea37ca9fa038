"""Price analyses: averages, quartiles, price history, price/mix decomposition and markdowns."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.measures import safe_divide, revenue, sum_where, to_wide_decimal
from tillroll.functions.text import is_non_empty
from tillroll.operators import filter_categories, require, weighted_mean
from tillroll.operators.joins import with_group_aggregates
from tillroll.operators.ranking import exact_quantiles
from tillroll.storage.scratch import materialize


def priced_sales(lines: DataFrame) -> DataFrame:
    """Filter to sale lines with a barcode, a positive unit price and a positive quantity."""
    return lines.filter(
        is_non_empty("jan_code") & (F.col("unit_price") > 0) & (F.col("quantity") > 0)
    )


def compute_price_by_maker(lines: DataFrame) -> DataFrame:
    """Compute units, revenue and quantity-weighted mean price per category and maker."""
    group_keys = ["category_name", "maker"]
    means = weighted_mean(
        require(lines, "unit_price", "quantity"), group_keys, "unit_price", "quantity"
    )
    return means.select(
        *group_keys,
        F.col("total_weight").alias("units"),
        F.col("weighted_total").alias("sales"),
        F.col("mean").alias("mean_price"),
    )


def compute_price_quartiles(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute exact quantity-weighted unit price quartiles per store and selected category."""
    group_keys = ["location", "category_name"]
    quartiles = {
        "p25_price": Fraction(1, 4),
        "median_price": Fraction(1, 2),
        "p75_price": Fraction(3, 4),
    }
    valid_lines = require(filter_categories(lines, categories), "location").filter(
        F.col("quantity") > 0
    )
    return exact_quantiles(
        valid_lines, group_keys, "unit_price", quartiles, weight="quantity"
    ).select(*group_keys, F.col("total_weight").alias("units"), *quartiles)


def compute_price_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per store and product, with one row per price period.

    The daily price is the one with the most units sold; ties go to the higher price. Days without
    sales do not end a period. ``valid_to`` is exclusive, and null for the current period.
    """
    store_product_keys = ["location", "jan_code"]
    date_window = Window.partitionBy(*store_product_keys).orderBy("sale_date")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_change = ~F.col("unit_price").eqNullSafe(F.lag("unit_price").over(date_window))
    cumulative_units_at_end = F.coalesce(
        F.lead("sold_before").over(date_window), "sold_in_all"
    )
    daily_prices = (
        require(priced_sales(lines), "location", "sale_date")
        .groupBy(*store_product_keys, "sale_date", "unit_price")
        .agg(F.sum("quantity").alias("units"))
        # Repartition by store and product only after aggregating to one row per day and price, so
        # high-volume products do not cause skew. All later steps reuse this shuffle, which
        # compresses much better when sorted.
        .sortWithinPartitions(*store_product_keys, "sale_date")
        .repartition(*store_product_keys)
        .groupBy(*store_product_keys, "sale_date")
        .agg(
            F.max_by("unit_price", F.struct("units", "unit_price")).alias("unit_price"),
            to_wide_decimal(F.sum("units")).alias("units"),
        )
    )
    price_changes = daily_prices.select(
        "*",
        is_change.alias("is_change"),
        (F.sum("units").over(date_window) - F.col("units")).alias("sold_before"),
        F.sum("units").over(unbounded_window).alias("sold_in_all"),
    ).filter("is_change")
    return price_changes.select(
        *store_product_keys,
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(date_window).alias("valid_to"),
        "unit_price",
        (cumulative_units_at_end - F.col("sold_before")).cast("bigint").alias("units"),
    )


def decompose_price_and_mix(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Decompose each store's mean price in the given categories into price and mix effects.

    ``avg_chain_price`` is the store's mean price with every product at its chain-wide mean price.
    A ``price_index`` above 1 means the store charges more for the same products; a ``mix_index``
    above 1 means it sells more expensive products. Multiplying both indexes by the chain-wide mean
    price gives ``avg_price``.
    """
    store_product_totals = materialize(
        require(priced_sales(filter_categories(lines, categories)), "location")
        .groupBy("location", "jan_code")
        .agg(F.sum("quantity").alias("units"), F.sum(revenue()).alias("sales"))
    )
    mean_price = safe_divide(F.sum("sales"), F.sum("units"))
    chain_price = mean_price.alias("chain_price")
    revenue_at_chain_prices = F.sum(F.col("units") * F.col("chain_price"))
    return (
        with_group_aggregates(
            store_product_totals, ["jan_code"], chain_price, spread_by="location"
        )
        .groupBy("location")
        .agg(
            F.sum("units").alias("units"),
            mean_price.alias("avg_price"),
            safe_divide(revenue_at_chain_prices, F.sum("units")).alias(
                "avg_chain_price"
            ),
        )
        .withColumn("price_index", safe_divide("avg_price", "avg_chain_price"))
        .withColumn(
            "mix_index",
            safe_divide(
                "avg_chain_price", store_product_totals.select(mean_price).scalar()
            ),
        )
    )


def compute_markdowns(lines: DataFrame) -> DataFrame:
    """Aggregate markdowns per category and hour.

    ``markdown`` sums the discounts on lines charged less than price times quantity.
    ``markdown_rate`` is its share of ``priced_sales``, the sum of price times quantity.
    """
    discount = revenue() - F.col("line_total")
    return (
        require(lines, "line_total")
        .filter(
            (F.col("unit_price") > 0)
            & (F.col("quantity") > 0)
            & F.col("hour").between(0, 23)
        )
        .groupBy("category_name", "hour")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(discount > 0).alias("marked_down_lines"),
            F.sum(revenue()).alias("priced_sales"),
            sum_where(discount > 0, discount).alias("markdown"),
        )
        .withColumn("markdown_rate", safe_divide("markdown", "priced_sales"))
    )
