"""Jobs that run the standing reports on export files archived in the ``export_lines`` table.

Each job restores the archived lines as text files in scratch space and runs the matching
``from_files`` report, so historical reports are reproduced by the same code that generated them.
Output is written to ``output_path``, or to scratch space if it is omitted. Additional keyword
arguments, such as ``categories`` or ``on_malformed``, are forwarded to the report.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillroll.defaults import RICE_BALL_LABEL
from tillroll.plans.reports import from_files, full_run, layouts
from tillroll.sinks import with_report_line
from tillroll.sources import read_pos, read_table
from tillroll.sources.tables import table_path
from tillroll.storage.scratch import Workspace, output_or_scratch, scratch_folder


def rice_ball_units_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the chain-wide total of rice-ball units sold.

    Quantities are summed net of returns. The result has one row, or none if there are no
    rice-ball lines.
    """
    report = _run_report_from_archive(
        from_files.write_category_units, spark, data_dir, output_path, settings
    )
    return with_report_line(
        report, layouts.category_units(settings.get("label", RICE_BALL_LABEL))
    )


def rice_ball_units_by_item_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the rice-ball units sold per product name.

    The rows sum to the chain-wide total and show which fillings sell best.
    """
    report = _run_report_from_archive(
        from_files.write_category_units_by_item, spark, data_dir, output_path, settings
    )
    return with_report_line(report, layouts.UNITS_BY_ITEM)


def average_unit_price_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the average unit price of nutrition products per store.

    Stores with no nutrition lines are omitted. The price is null if the net quantity is zero.
    """
    report = _run_report_from_archive(
        from_files.write_average_unit_price, spark, data_dir, output_path, settings
    )
    return with_report_line(report, layouts.AVERAGE_PRICE)


def daily_sales_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write one store's daily nutrition revenue.

    Each line includes the weekday and holiday flag to show weekly seasonality.
    """
    report = _run_report_from_archive(
        from_files.write_daily_sales, spark, data_dir, output_path, settings
    )
    return with_report_line(report, layouts.DAILY_SALES)


def daily_sales_by_location_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the daily nutrition revenue of several stores, partitioned by store label.

    A single scan covers all stores, and each partition can be delivered to its store separately.
    """
    report = _run_report_from_archive(
        from_files.write_daily_sales_by_location, spark, data_dir, output_path, settings
    )
    return with_report_line(report, layouts.DAILY_SALES)


def total_sales_by_location_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write each store's total sales across all categories.

    The total sums the amounts actually charged, so use it for cash register reconciliation.
    """
    report = _run_report_from_archive(
        from_files.write_total_sales_by_location, spark, data_dir, output_path, settings
    )
    return with_report_line(report, layouts.TOTAL_SALES)


def sales_share_by_location_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the nutrition share of each store's total sales.

    Shares make stores of different sizes comparable. Nutrition and total sales are also included.
    """
    return _run_report_from_archive(
        from_files.write_sales_share_by_location, spark, data_dir, output_path, settings
    )


def daily_weekday_share_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the nutrition share per store and date, along with its weekday baseline.

    The baseline is the share pooled over all of the store's dates with the same weekday.
    """
    return _run_report_from_archive(
        from_files.write_daily_weekday_share, spark, data_dir, output_path, settings
    )


def daily_weekday_share_as_coded_report(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the daily share using the legacy calculation, including its bugs.

    Prices are squared and sums wrap at 32 bits. Use only to reconcile new and legacy output.
    """
    return daily_weekday_share_report(
        spark, data_dir, output_path, as_coded=True, **settings
    )


def all_reports_run(
    spark: SparkSession, data_dir: str, output_path: str | None = None, **settings: Any
) -> DataFrame:
    """Write the five regular reports from a single scan, resuming an interrupted run if possible.

    Returns a line count and a control total for each report and label, read back from the files.
    """
    settings["origin_path"] = table_path(data_dir, "export_lines")
    return _run_report_from_archive(
        full_run.write_all_reports, spark, data_dir, output_path, settings
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the export files into typed sale lines.

    The result is the input to every report: one row per valid line, including duplicates.
    """
    return read_pos(
        spark,
        _restore_export_files(spark, data_dir, scratch_folder(spark, "exports").path),
        "drop",
    )


def _run_report_from_archive(
    write_fn: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    output_path: str | None,
    settings: dict[str, Any],
) -> DataFrame:
    with Workspace() as workspace:
        input_path = _restore_export_files(spark, data_dir, workspace.new_path(spark))
        return write_fn(
            spark, input_path, output_or_scratch(spark, output_path), **settings
        )


def _restore_export_files(spark: SparkSession, data_dir: str, path: str) -> str:
    """Write the archived lines as text, unsorted to avoid a shuffle; no report depends on order."""
    read_table(spark, data_dir, "export_lines").select("line_text").write.text(
        path, lineSep="\n"
    )
    return path
