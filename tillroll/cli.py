"""Command-line interface. Master, memory and checkpoint directory come from the Spark config."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from tillroll.catalog import all_jobs
from tillroll.plans.reports import from_files, full_run
from tillroll.plans.reports.differences import diff_reports
from tillroll.schema import TABLES
from tillroll.sinks import write_table
from tillroll.sinks.versioned import list_superseded_folders
from tillroll.sources import read_export_lines, table_path
from tillroll.storage import files

_REPORTS = {
    "units": from_files.write_category_units,
    "units-by-item": from_files.write_category_units_by_item,
    "average-price": from_files.write_average_unit_price,
    "daily-sales": from_files.write_daily_sales,
    "daily-sales-by-location": from_files.write_daily_sales_by_location,
    "total-sales": from_files.write_total_sales_by_location,
    "sales-share": from_files.write_sales_share_by_location,
    "weekday-share": from_files.write_daily_weekday_share,
    "all": full_run.write_all_reports,
}


def _parse_labelled_location(text: str) -> tuple[str, str]:
    location, separator, label = text.rpartition("=")
    if not separator or not label:
        raise argparse.ArgumentTypeError(f"expected LOCATION=LABEL, not {text!r}")
    return location, label


# Each command accepts only the arguments that appear in its function's signature.
_ARGUMENTS = {
    "input_path": {"help": "an export file, or a folder of them"},
    "data_dir": {"help": "the folder of tables"},
    "output_path": {"help": "the folder in which the report or table is kept"},
    "old_path": {"help": "the folder of the report to compare with"},
    "new_path": {"help": "the folder of the report to check"},
    "table": {"help": "the folder of a table that is updated in place"},
    "category": {"help": "the category whose units are counted (default: rice balls)"},
    "label": {"help": "what the report calls that category (default: onigiri)"},
    "categories": {
        "nargs": "+",
        "help": "the target categories (default: nutrition products)",
    },
    "location": {"help": "the store to report on"},
    "locations": {
        "nargs": "+",
        "type": _parse_labelled_location,
        "metavar": "LOCATION=LABEL",
    },
    "as_coded": {
        "action": "store_true",
        "help": "give the daily share of legacy reports",
    },
    "on_malformed": {"choices": ["drop", "fail"], "help": "default: drop"},
    "set_name": {"help": "a set in the table category_sets"},
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "the time at which the first run ends",
    },
    "period": {
        "choices": ["day", "week", "month"],
        "help": "how much a change rewrites at least",
    },
    "seed": {"type": int, "help": "the same seed gives the same sample"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, defaulting to the command-line arguments."""
    arguments = vars(_build_parser().parse_args(argv))
    arguments.pop("command")(**arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillroll", description="Point-of-sale analytics on Spark"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable) -> argparse.ArgumentParser:
        subparser = _add_subcommand(subparsers, name, command)
        subparser.set_defaults(command=command)
        return subparser

    report_subparsers = add_command("report", _write_report).add_subparsers(
        dest="name", required=True
    )
    for name, writer in _REPORTS.items():
        _add_subcommand(report_subparsers, name, writer)
    job_subparsers = add_command("run", _run_job).add_subparsers(
        dest="name", required=True, metavar="job"
    )
    for name, job in all_jobs().items():
        _add_subcommand(job_subparsers, name, job).add_argument(
            "--result-path",
            help="write the result there as Parquet instead of showing it",
        )
    add_command("jobs", _list_jobs)
    add_command("compare", _compare_reports)
    add_command("archive", _archive_exports)
    add_command("superseded", _list_superseded)
    return parser


def _add_subcommand(
    subparsers: Any, name: str, function: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand for ``function``. Parameters with a default become options."""
    parser = subparsers.add_parser(
        name,
        help=_get_doc_summary(function).replace("%", "%%"),
        description=inspect.getdoc(function),
        argument_default=argparse.SUPPRESS,
    )
    for argument, parameter in inspect.signature(function).parameters.items():
        if argument in _ARGUMENTS:
            is_required = parameter.default is parameter.empty
            name_or_flag = (
                argument if is_required else f"--{argument.replace('_', '-')}"
            )
            parser.add_argument(name_or_flag, **_ARGUMENTS[argument])
    return parser


def _write_report(name: str, **arguments: Any) -> None:
    """Write a standard report from export files."""
    if "locations" in arguments:
        arguments["locations"] = dict(arguments["locations"])
    _REPORTS[name](_get_spark_session(name), **arguments).show(truncate=False)


def _run_job(name: str, result_path: str | None = None, **arguments: Any) -> None:
    """Run a job on the tables in a data directory."""
    spark = _get_spark_session(name)
    for path in filter(None, [result_path, arguments.get("output_path")]):
        for table in TABLES:
            files.require_disjoint_paths(
                spark, table_path(arguments["data_dir"], table), path
            )
    if result_path and "output_path" in arguments:
        files.require_disjoint_paths(spark, arguments["output_path"], result_path)
    result_df = all_jobs()[name](spark, **arguments)
    if result_path:
        write_table(result_df, result_path)
    else:
        result_df.show(truncate=40)


def _list_jobs() -> None:
    """List the available jobs with a summary of each."""
    for name, job in all_jobs().items():
        print(f"{name:37}{_get_doc_summary(job)}")


def _compare_reports(old_path: str, new_path: str) -> None:
    """Show the first lines that differ between two reports, and fail if there are any."""
    diff_df = diff_reports(_get_spark_session("compare"), old_path, new_path)
    if count := diff_df.count():
        diff_df.orderBy("report_line").show(truncate=False)
        raise SystemExit(f"{count} lines differ")


def _archive_exports(input_path: str, data_dir: str) -> None:
    """Archive export files to the export_lines table, with file names and line numbers."""
    spark = _get_spark_session("archive")
    path = table_path(data_dir, "export_lines")
    files.require_disjoint_paths(spark, input_path, path)
    write_table(read_export_lines(spark, input_path), path)


def _list_superseded(table: str) -> None:
    """List directories from earlier runs that a table no longer needs."""
    for folder in list_superseded_folders(_get_spark_session("superseded"), table):
        print(folder)


def _get_spark_session(name: str) -> SparkSession:
    return SparkSession.builder.appName(f"tillroll {name}").getOrCreate()


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
