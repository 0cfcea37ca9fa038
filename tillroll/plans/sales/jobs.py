"""Jobs that run the sales analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import with_amount, with_target_flag, with_weekday_label
from tillroll.plans.sales import category_sets, shares, trends
from tillroll.sinks import write_table
from tillroll.sources import read_table
from tillroll.storage.scratch import output_or_scratch


def enrich_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add revenue, a nutrition flag and a weekday label to every sale line.

    No rows are dropped, so ad-hoc queries can build on the result and reuse the report definitions.
    """
    passthrough_columns = [
        "line_id",
        "location",
        "sale_date",
        "weekday",
        "category_name",
        "line_total",
    ]
    return (
        read_table(spark, data_dir, "receipt_lines")
        .transform(with_amount)
        .transform(with_target_flag)
        .transform(with_weekday_label)
        .select(*passthrough_columns, "amount", "is_target", "weekday_label")
    )


def extract_set_lines_by_label(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    set_name: str = "ready_meals",
) -> DataFrame:
    """Write the labelled stores' lines in one category set, partitioned by store label.

    Line values are unchanged, so stores can analyse their own data.
    """
    lines = category_sets.select_labelled_set_lines(
        read_table(spark, data_dir, "receipt_lines").drop("received_at"),
        read_table(spark, data_dir, "category_sets"),
        read_table(spark, data_dir, "location_labels"),
        set_name,
    )
    written_lines = write_table(
        lines, output_or_scratch(spark, output_path), partition_by="label"
    )
    # Empty partition values are read back as null. Labels are never null, so restore them to "".
    return written_lines.fillna({"label": ""})


def target_share_by_buyer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's nutrition share of sales by buyer sex and age.

    Shows who buys nutrition products. Missing flags form their own groups so that totals reconcile.
    """
    return shares.compute_share_by_buyer(read_table(spark, data_dir, "receipt_lines"))


def hourly_target_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each store's nutrition share of revenue by hour and day type.

    Each row also includes the all-day share, to help schedule restocking and displays.
    """
    return shares.compute_share_by_hour(read_table(spark, data_dir, "receipt_lines"))


def area_location_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's monthly nutrition share with that of its area type.

    Stores in similar areas are a fairer benchmark than the whole chain.
    """
    return shares.compare_share_with_area(read_table(spark, data_dir, "receipt_lines"))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales and nutrition share from store-month level to the whole chain.

    The result includes all four grains for drill-down, and each sums to the same totals.
    """
    return shares.compute_subtotals(read_table(spark, data_dir, "receipt_lines"))


def category_set_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every category set at every store.

    Units, sales, share and mean price come from one scan. Sets with no sales at a store get zero
    totals.
    """
    return category_sets.summarise_category_sets(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "category_sets"),
    )


def daily_weekday_share_by_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and weekday shares for all category sets in a single pass.

    Extends the standing share report beyond nutrition, with one row per set, store and date.
    """
    return category_sets.compute_weekday_shares_by_set(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "category_sets"),
    )


def holiday_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holiday uplift factor for each store's nutrition revenue.

    Sundays count as holidays. Orders ahead of a holiday can be scaled by the factor.
    """
    return trends.compute_holiday_uplift(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "holiday_dates"),
    )


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily nutrition revenue, its weekly moving average and month-to-date total per store.

    Dates without sales are filled with 0, so the series can be charted directly.
    """
    return trends.compute_daily_trend(read_table(spark, data_dir, "receipt_lines"))


def monthly_category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth per store and category.

    Growth is null if the category had no sales in the previous calendar month.
    """
    return trends.compute_category_growth(read_table(spark, data_dir, "receipt_lines"))


def unusual_share_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dates on which a store's nutrition share is an outlier for that weekday.

    More than three standard deviations usually means a bulk order, an event or a data entry error.
    """
    return trends.find_outlier_days(read_table(spark, data_dir, "receipt_lines"))
