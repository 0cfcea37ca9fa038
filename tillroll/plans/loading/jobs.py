"""Loading jobs. Tables are written to ``output_path``, or to scratch space if it is not set."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.dates import Period
from tillroll.operators import first_deliveries
from tillroll.plans.loading import cleaning, corrections, daily_sales, exports, monthly
from tillroll.sinks import write_table
from tillroll.sources import read_table
from tillroll.storage.scratch import output_or_scratch


def quarantine_malformed_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Split the export lines into a typed table and a quarantine table.

    Returns the quarantined lines, with the file name, line number and reason needed to fix them.
    """
    path = output_or_scratch(spark, output_path)
    lines = read_table(spark, data_dir, "export_lines")
    return exports.load_with_quarantine(
        lines, f"{path}/sale_lines", f"{path}/quarantine"
    )


def strict_file_load(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Load each export file on an all-or-nothing basis.

    Use this when a partial file is worse than a missing one. Returns the load status of each file.
    """
    lines = read_table(spark, data_dir, "export_lines")
    return exports.load_valid_files(lines, output_or_scratch(spark, output_path))


def build_clean_sales_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the export lines that pass validation, and account for the rejected ones.

    Malformed lines, redelivered lines and price outliers are quarantined. Returns the totals for
    each kind of line per store and month.
    """
    path = output_or_scratch(spark, output_path)
    lines, category_sets = (
        read_table(spark, data_dir, name) for name in ("export_lines", "category_sets")
    )
    return cleaning.load_clean_table(
        lines, category_sets, f"{path}/sale_lines", f"{path}/quarantine"
    )


def find_repeated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export files whose content was already delivered under another name.

    Reports would double-count these files. Returns one row per file, naming its original.
    """
    return exports.find_duplicate_files(read_table(spark, data_dir, "export_lines"))


def find_redelivered_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find store days that appear in more than one export file.

    This detects files redelivered with small changes, and reports how much they inflate each day.
    """
    return exports.find_redelivered_store_days(
        read_table(spark, data_dir, "export_lines")
    )


def load_monthly_table(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    cutoff: datetime = datetime(2024, 2, 1),
) -> DataFrame:
    """Append export files to the monthly table, loading each file name only once.

    Files whose delivery began before ``cutoff`` form one load and the rest form a second. Returns
    the totals per month and store, with the number of lines added by the second load.
    """
    lines = read_table(spark, data_dir, "export_lines")
    table = monthly.MonthlyTable(spark, output_or_scratch(spark, output_path))
    table.load(lines, until=cutoff)
    table.load(lines)
    return table.summary_since(cutoff)


def deduplicate_receipt_lines(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the deduplicated POS feed, keeping the first delivery of each sale line.

    Tills resend lines, which would inflate totals. ``deliveries`` counts how often each arrived.
    """
    lines = first_deliveries(read_table(spark, data_dir, "receipt_lines"))
    return write_table(lines, output_or_scratch(spark, output_path))


def merge_line_corrections(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    period: Period = "month",
) -> DataFrame:
    """Merge the corrections into the sale line table.

    The latest correction for a line updates, inserts or voids it. Returns the remaining lines.
    """
    table = corrections.LineTable(spark, output_or_scratch(spark, output_path), period)
    table.receive(read_table(spark, data_dir, "receipt_lines"))
    table.correct(read_table(spark, data_dir, "line_corrections"))
    return table.read()


def refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    cutoff: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Incrementally refresh the daily nutrition revenue table with newly received lines.

    The table is refreshed up to ``cutoff`` and then to the end of the feed. Returns each store day
    with a status showing whether the second refresh added it, restated it or left it unchanged.
    """
    feed = read_table(spark, data_dir, "receipt_lines")
    table = daily_sales.DailySalesTable(spark, output_or_scratch(spark, output_path))
    table.refresh(feed, until=cutoff)
    table.refresh(feed)
    return table.changes_since(cutoff)


def restate_daily_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published store days that the corrections would change.

    Each row has total and nutrition revenue before and after, and the restated share to publish.
    """
    return corrections.find_restated_days(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "line_corrections"),
    )
