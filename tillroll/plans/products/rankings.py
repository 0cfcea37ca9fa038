"""Product and maker rankings: top sellers, ABC classification and market concentration."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.dates import sale_month
from tillroll.functions.measures import safe_divide, revenue, to_wide_decimal
from tillroll.functions.text import is_non_empty
from tillroll.operators import filter_categories, require
from tillroll.operators.ranking import with_running_total


def rank_top_items(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES, top_n: int = 10
) -> DataFrame:
    """Return each store's ``top_n`` products in the categories, ranked by revenue, units and name.

    Spark also applies the rank limit before the shuffle, so no single task has to process all of a
    store's products.
    """
    sort_order = [F.desc("sales"), F.desc("units"), "item_name"]
    rank_window = Window.partitionBy("location").orderBy(*sort_order)
    return (
        filter_categories(lines, categories)
        .transform(require, "location", "item_name", "unit_price", "quantity")
        .groupBy("location", "item_name")
        .agg(F.sum("quantity").alias("units"), F.sum(revenue()).alias("sales"))
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select("location", "sales_rank", "item_name", "units", "sales")
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and assign ABC classes by cumulative sales share.

    A product is class A if higher-ranked products account for less than ``a_percent`` of sales,
    class B if they account for less than ``b_percent``, and class C otherwise.
    """
    product_sales = (
        require(lines, "line_total")
        .filter(is_non_empty("jan_code"))
        .groupBy("jan_code")
        .agg(F.sum("line_total").alias("sales"))
        .filter(F.col("sales") > 0)
    )
    scaled_preceding_sales = (
        to_wide_decimal(F.col("running_total") - F.col("sales")) * 100
    )
    total = to_wide_decimal("grand_total")
    abc_class = (
        F.when(scaled_preceding_sales < total * a_percent, "A")
        .when(scaled_preceding_sales < total * b_percent, "B")
        .otherwise("C")
    )
    return with_running_total(
        product_sales, [F.desc("sales"), "jan_code"], "sales"
    ).select(
        "jan_code",
        "sales",
        F.col("position").alias("sales_rank"),
        safe_divide("running_total", "grand_total").alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def compute_maker_concentration(lines: DataFrame) -> DataFrame:
    """Compute the top maker and the Herfindahl index per category and month.

    The index is the sum of the makers' squared sales shares and equals 1 for a single maker. Only
    makers with positive sales are included.
    """
    sales = F.col("sales")
    return (
        require(lines, "category_name", "sale_date", "line_total")
        .filter(is_non_empty("maker"))
        .groupBy("category_name", sale_month(), "maker")
        .agg(F.sum("line_total").alias("sales"))
        .filter(sales > 0)
        .groupBy("category_name", "sale_month")
        .agg(
            F.count("*").alias("maker_count"),
            F.sum(sales).alias("sales"),
            F.min(F.struct(-sales, "maker"))["maker"].alias("top_maker"),
            safe_divide(F.max(sales), F.sum(sales)).alias("top_share"),
            safe_divide(F.sum(sales**2), F.sum(sales) ** 2).alias("concentration"),
        )
    )
