"""Data quality audit jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.audits import amounts, legacy, profile, spelling, timing
from tillroll.plans.loading.exports import valid_lines
from tillroll.schema import SALE_COLUMNS
from tillroll.sources import read_table


def reconcile_revenue_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile charged totals with price times quantity.

    Reports use both measures, so the difference per store and category explains their discrepancies.
    """
    return amounts.compute_revenue_differences(
        read_table(spark, data_dir, "receipt_lines")
    )


def audit_legacy_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store days on which the legacy share's 32-bit sums overflowed.

    Legacy reports are invalid for those days. Each row has both the correct and the wrapped sums.
    """
    return legacy.find_overflow_days(
        valid_lines(read_table(spark, data_dir, "export_lines"))
    )


def measure_legacy_share_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of the legacy daily share against the actual revenue share per store.

    The legacy formula squares prices, which biases it even on days without overflow.
    """
    return legacy.compute_share_errors(
        valid_lines(read_table(spark, data_dir, "export_lines"))
    )


def find_miskeyed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List export lines whose price differs from the category median by more than a factor of ten.

    These outliers pass validation, but a single one can distort a store's mean. Each row includes
    its source file and line number.
    """
    lines = valid_lines(read_table(spark, data_dir, "export_lines"))
    return amounts.find_price_outliers(
        lines.select("file_name", "line_no", "location", "category_name", "unit_price")
    )


def audit_calendar_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the weekday and holiday flag recorded by the tills against the calendar.

    Reports group by the stored values, so an incorrect value splits a day across groups. Only store
    days with mismatches are returned.
    """
    return timing.find_calendar_mismatches(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "holiday_dates"),
    )


def find_missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the date ranges for which a store has no data.

    Gaps indicate closures or data loss and should not be treated as zero demand.
    """
    return timing.find_trading_day_gaps(read_table(spark, data_dir, "receipt_lines"))


def find_missing_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the store days with gaps in their receipt number sequence.

    This detects partial data loss that a check for missing days would not catch.
    """
    return timing.missing_receipts(read_table(spark, data_dir, "receipt_lines"))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's typical and worst-case delay from sale to arrival.

    This shows how long to wait for late-arriving data before finalising a day's figures.
    """
    return timing.compute_arrival_delays(read_table(spark, data_dir, "receipt_lines"))


def find_near_miss_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List category names that match a category set member only after normalisation.

    Set membership uses exact matching, so a difference in character width or whitespace excludes
    their sales from the set.
    """
    return spelling.find_category_variants(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "category_sets"),
    )


def merge_phantom_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the spelling variants of each store name and total their sales.

    Grouping by the raw name treats each variant as a separate store. Each row also reports the
    sales recorded under misspelt names.
    """
    return spelling.merge_location_variants(
        read_table(spark, data_dir, "receipt_lines")
    )


def audit_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List missing, malformed and mistyped barcodes.

    Line counts, store counts and sales totals help prioritise fixes.
    """
    return spelling.find_invalid_barcodes(read_table(spark, data_dir, "receipt_lines"))


def profile_sale_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, empty strings and distinct values in each sale column of the till feed.

    Also reports minimum and maximum values. Use it as a first check before relying on a column.
    """
    lines = read_table(spark, data_dir, "receipt_lines")
    return profile.profile_columns(lines.select(*SALE_COLUMNS))
