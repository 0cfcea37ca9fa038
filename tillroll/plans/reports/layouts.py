"""Line formats of the standing reports. Downstream systems read them, so they must not change."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.defaults import RICE_BALL_LABEL
from tillroll.sinks.reports import Layout, concat_fields


def category_units(label: str) -> Layout:
    """Build the single-line category units layout, using ``label`` as the category name."""
    return Layout(
        lambda: concat_fields("\t", F.lit(label), "units"), order=("category_name",)
    )


def _average_price_line() -> Column:
    return concat_fields(
        "\t", "location", F.col("avg_unit_price").cast("decimal(38,2)")
    )


def _daily_sales_line() -> Column:
    formatted_date = F.date_format("sale_date", "yyyy/MM/dd")
    date_with_weekday = concat_fields(
        "", formatted_date, F.lit(" ("), "weekday_label", F.lit(")")
    )
    return concat_fields("\t", date_with_weekday, "holiday_flag", "location", "sales")


def _weekday_share_line() -> Column:
    store_day_key = concat_fields(
        ":", "location", F.date_format("sale_date", "yyyyMMdd")
    )
    return concat_fields(
        "\t",
        store_day_key,
        concat_fields(":", "weekday", "daily_share", "weekday_share"),
    )


def _tab_separated_layout(key: str, *value_columns: str) -> Layout:
    return Layout(lambda: concat_fields("\t", key, *value_columns), order=(key,))


CATEGORY_UNITS = category_units(RICE_BALL_LABEL)
UNITS_BY_ITEM = _tab_separated_layout("item_name", "units")
AVERAGE_PRICE = Layout(_average_price_line, order=("location",))
DAILY_SALES = Layout(
    _daily_sales_line, order=("sale_date", "weekday", "holiday_flag", "location")
)
TOTAL_SALES = _tab_separated_layout("location", "total_sales")
SALES_SHARE = _tab_separated_layout("location", "target_sales", "total_sales", "share")
WEEKDAY_SHARE = Layout(_weekday_share_line, order=("location", "weekday", "sale_date"))
