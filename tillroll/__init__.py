"""Point-of-sale reports and analytics on Apache Spark."""

from tillroll.plans.reports import layouts
from tillroll.plans.reports.standing import (
    average_unit_price,
    category_units,
    category_units_by_item,
    daily_sales,
    daily_sales_by_location,
    daily_weekday_share,
    sales_share_by_location,
    total_sales_by_location,
)
from tillroll.sinks import write_report, write_table
from tillroll.sources import parse_pos, read_pos, read_table

__all__ = [
    "average_unit_price",
    "category_units",
    "category_units_by_item",
    "daily_sales",
    "daily_sales_by_location",
    "daily_weekday_share",
    "layouts",
    "parse_pos",
    "read_pos",
    "read_table",
    "sales_share_by_location",
    "total_sales_by_location",
    "write_report",
    "write_table",
]
