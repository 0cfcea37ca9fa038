"""Weekly performance of new products after launch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import safe_divide, integer_divide
from tillroll.functions.text import is_non_empty
from tillroll.operators import require
from tillroll.operators.joins import broadcast_if_small, with_group_aggregates
from tillroll.storage.scratch import materialize


def compute_weekly_launch_metrics(lines: DataFrame, warmup_days: int = 28) -> DataFrame:
    """Compute units, store counts and category share per new product and complete week since launch.

    A barcode is new if it first sells at least ``warmup_days`` after the start of the data and none
    of its names was sold before, which excludes relaunches. ``repeat_stores`` counts the week's
    ``stores`` that also sold it in an earlier week. ``category_share`` is its share of units across
    all barcodes with the same most frequent category.
    """
    sales = require(lines, "location", "sale_date").filter(
        (F.col("quantity") > 0)
        & is_non_empty("jan_code")
        & is_non_empty("item_name")
        & is_non_empty("category_name")
    )
    daily_sales = materialize(
        sales.groupBy("jan_code", "item_name", "category_name", "sale_date").agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("units")
        )
    )
    products = materialize(_summarise_products(daily_sales))
    first_date, last_date = daily_sales.agg(
        F.min("sale_date"), F.max("sale_date")
    ).first()
    launches = products.filter(
        (F.datediff("launch_date", F.lit(first_date)) >= warmup_days)
        & (F.col("first_named") == F.col("launch_date"))
    )
    complete_weeks = _launch_week_number(F.date_add(F.lit(last_date), 1)) - 1
    return (
        launches.filter(complete_weeks > 0)
        .withColumn("week_no", F.explode(F.sequence(F.lit(1), complete_weeks)))
        .withColumn("week_start", F.date_add("launch_date", (F.col("week_no") - 1) * 7))
        .join(_compute_weekly_uptake(sales, launches), ["jan_code", "week_no"], "left")
        .join(
            _compute_rolling_category_units(daily_sales, products),
            ["category_name", "week_start"],
            "left",
        )
        .fillna(0, ["units", "stores", "repeat_stores"])
        .select(
            "jan_code",
            "category_name",
            "launch_date",
            "week_no",
            "units",
            "stores",
            "repeat_stores",
            safe_divide("units", "category_units").alias("category_share"),
        )
    )


def _launch_week_number(date: Column) -> Column:
    return (integer_divide(F.datediff(date, "launch_date"), 7) + 1).cast("int")


def _summarise_products(daily_sales: DataFrame) -> DataFrame:
    """Return each barcode's most frequent category, launch date and the first sale date of any of its names."""
    product_variants = daily_sales.groupBy(
        "jan_code", "item_name", "category_name"
    ).agg(F.sum("lines").alias("lines"), F.min("sale_date").alias("launch_date"))
    name_first_sold = F.min("launch_date").alias("first_named")
    min_date_aggs = [F.min(name).alias(name) for name in ("launch_date", "first_named")]
    top_category = F.min(F.struct(-F.col("lines"), "category_name"))["category_name"]
    return (
        with_group_aggregates(
            product_variants, ["item_name"], name_first_sold, spread_by="jan_code"
        )
        .groupBy("jan_code", "category_name")
        .agg(F.sum("lines").alias("lines"), *min_date_aggs)
        .groupBy("jan_code")
        .agg(top_category.alias("category_name"), *min_date_aggs)
    )


def _compute_weekly_uptake(sales: DataFrame, launches: DataFrame) -> DataFrame:
    """Compute ``units``, ``stores`` and ``repeat_stores`` per new product and week with sales."""
    first_week = F.min("week_no").over(Window.partitionBy("jan_code", "location"))
    return (
        sales.join(
            broadcast_if_small(launches.select("jan_code", "launch_date")), "jan_code"
        )
        .groupBy(
            "jan_code",
            "location",
            _launch_week_number(F.col("sale_date")).alias("week_no"),
        )
        .agg(F.sum("quantity").alias("units"))
        .withColumn("is_repeat", F.col("week_no") > first_week)
        .groupBy("jan_code", "week_no")
        .agg(
            F.sum("units").alias("units"),
            F.count("*").alias("stores"),
            F.count_if("is_repeat").alias("repeat_stores"),
        )
    )


def _compute_rolling_category_units(
    daily_sales: DataFrame, products: DataFrame
) -> DataFrame:
    """Sum each category's units over the seven-day window beginning at each ``week_start``."""
    week_starts = F.sequence(F.date_sub("sale_date", 6), "sale_date")
    return (
        daily_sales.drop("category_name")
        .join(products, "jan_code")
        .groupBy("category_name", "sale_date")
        .agg(F.sum("units").alias("units"))
        .withColumn("week_start", F.explode(week_starts))
        .groupBy("category_name", "week_start")
        .agg(F.sum("units").alias("category_units"))
    )
