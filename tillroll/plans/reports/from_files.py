"""End-to-end pipelines that read export files and write each standing report as text.

Every function reads the file or directory at ``input_path``, overwrites the report at
``output_path`` and returns the report's rows. Malformed lines are dropped by default; with
``on_malformed="fail"``, they fail the run before any existing output is modified.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.defaults import (
    MAIN_LOCATION,
    NUTRITION_CATEGORIES,
    REPORT_LOCATIONS,
    RICE_BALL_CATEGORY,
    RICE_BALL_LABEL,
)
from tillroll.plans.reports import layouts, standing
from tillroll.sinks import Layout, write_report
from tillroll.sources.export_text import OnMalformed, read_pos
from tillroll.storage import files
from tillroll.storage.scratch import materialize


def write_category_units(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    category: str = RICE_BALL_CATEGORY,
    on_malformed: OnMalformed = "drop",
    label: str = RICE_BALL_LABEL,
) -> DataFrame:
    """Report the units sold in one category."""
    report = standing.category_units(
        read_pos(spark, input_path, on_malformed), category
    )
    return _publish(report, input_path, output_path, layouts.category_units(label))


def write_category_units_by_item(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    category: str = RICE_BALL_CATEGORY,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Report the units sold per product in one category."""
    report = standing.category_units_by_item(
        read_pos(spark, input_path, on_malformed), category
    )
    return _publish(report, input_path, output_path, layouts.UNITS_BY_ITEM)


def write_average_unit_price(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Report each store's quantity-weighted mean price in the given categories."""
    report = standing.average_unit_price(
        read_pos(spark, input_path, on_malformed), categories
    )
    return _publish(report, input_path, output_path, layouts.AVERAGE_PRICE)


def write_daily_sales(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    location: str = MAIN_LOCATION,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Report one store's daily revenue in the given categories."""
    report = standing.daily_sales(
        read_pos(spark, input_path, on_malformed), location, categories
    )
    return _publish(report, input_path, output_path, layouts.DAILY_SALES)


def write_daily_sales_by_location(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    locations: Mapping[str, str] = REPORT_LOCATIONS,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Report the daily revenue of several stores, with one partition per label that has sales."""
    lines = read_pos(spark, input_path, on_malformed)
    report = standing.daily_sales_by_location(lines, locations, categories)
    return _publish(
        report, input_path, output_path, layouts.DAILY_SALES, partition_by="label"
    )


def write_total_sales_by_location(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Report each store's total sales across all categories."""
    report = standing.total_sales_by_location(read_pos(spark, input_path, on_malformed))
    return _publish(report, input_path, output_path, layouts.TOTAL_SALES)


def write_sales_share_by_location(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Report the given categories' share of each store's total sales."""
    report = standing.sales_share_by_location(
        read_pos(spark, input_path, on_malformed), categories
    )
    return _publish(report, input_path, output_path, layouts.SALES_SHARE)


def write_daily_weekday_share(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    as_coded: bool = False,
    on_malformed: OnMalformed = "drop",
) -> DataFrame:
    """Report the given categories' daily and weekday revenue shares per store and date."""
    lines = read_pos(spark, input_path, on_malformed)
    report = standing.daily_weekday_share(lines, categories, as_coded)
    return _publish(report, input_path, output_path, layouts.WEEKDAY_SHARE)


def _publish(
    report: DataFrame,
    input_path: str,
    output_path: str,
    layout: Layout,
    partition_by: str | None = None,
) -> DataFrame:
    """Write a report, materializing it first to scan the input once and fail fast on bad input."""
    files.require_disjoint_paths(report.sparkSession, input_path, output_path)
    materialized_report = materialize(report)
    write_report(materialized_report, output_path, layout, partition_by)
    return materialized_report
