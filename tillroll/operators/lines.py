"""Filters and derived columns for sale lines."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES, WEEKDAY_LABELS
from tillroll.functions.dates import SUNDAY, iso_weekday, weekday_label
from tillroll.functions.measures import in_categories, is_one_of, revenue


def require(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to scans."""
    return rows.filter(reduce(and_, (F.col(name).isNotNull() for name in columns)))


def filter_categories(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Keep the lines whose category exactly matches one of ``categories``."""
    return lines.filter(in_categories(categories))


def filter_locations(lines: DataFrame, locations: Iterable[str]) -> DataFrame:
    """Keep the lines whose store exactly matches one of ``locations``."""
    return lines.filter(is_one_of("location", locations))


def with_amount(lines: DataFrame) -> DataFrame:
    """Add ``amount``: price times quantity, negative for a return."""
    return lines.withColumn("amount", revenue())


def with_target_flag(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Add ``is_target``: whether the category is one of ``categories``. It is never null."""
    return lines.withColumn("is_target", in_categories(categories))


def with_weekday_label(
    rows: DataFrame, labels: Sequence[str] = WEEKDAY_LABELS
) -> DataFrame:
    """Add ``weekday_label`` for the weekday recorded by the till; ``labels`` start on Monday."""
    return rows.withColumn("weekday_label", weekday_label(labels))


def with_holiday(rows: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``is_holiday``: whether ``sale_date`` is a Sunday or a listed ``holiday_date``."""
    holiday_dates = holidays.select("holiday_date").distinct()
    is_holiday = (iso_weekday("sale_date") == SUNDAY) | F.col(
        "holiday_date"
    ).isNotNull()
    return rows.join(
        holiday_dates, F.col("sale_date") == F.col("holiday_date"), "left"
    ).select(*rows.columns, is_holiday.alias("is_holiday"))
