"""Generate the five regular reports in a resumable run that scans the input once.

The output directory has one subdirectory per report, plus two for staging data and run state::

    rice_ball_units/  average_unit_price/  total_sales/  daily_weekday_share/
    daily_sales/label=<label>/
    _input/day_totals/   input pre-aggregated to a few rows per store and date
    _runs/<number>/      completion markers for each run's steps
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES, REPORT_LOCATIONS, RICE_BALL_CATEGORY
from tillroll.functions.measures import (
    in_categories,
    revenue,
    sum_or_zero,
    to_wide_decimal,
)
from tillroll.plans.reports import layouts, standing
from tillroll.sinks import write_report, write_table
from tillroll.sources.export_text import OnMalformed, read_pos, read_text_lines
from tillroll.storage import files

_DAY_TOTALS = "_input/day_totals"
_DAILY_SALES = "daily_sales"


def write_all_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    category: str = RICE_BALL_CATEGORY,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    locations: Mapping[str, str] = REPORT_LOCATIONS,
    on_malformed: OnMalformed = "drop",
    origin_path: str | None = None,
) -> DataFrame:
    """Write the five regular reports and return control totals of the written lines.

    If the last run into ``output_path`` was interrupted and the input files and settings are
    unchanged, only its incomplete steps are run. Otherwise every report is overwritten. If the
    input is regenerated for each run, set ``origin_path`` to the source files to fingerprint.
    """
    files.require_disjoint_paths(spark, input_path, output_path)
    categories = list(categories)
    settings = [category, categories, dict(locations), on_malformed]
    signature = {
        "input": _fingerprint_input(spark, origin_path or input_path),
        "settings": settings,
    }
    run = _ResumableRun(spark, output_path, signature)

    preaggregated = _preaggregate_lines(
        read_pos(spark, input_path, on_malformed), [category, *categories]
    )
    run.complete(_DAY_TOTALS, partial(write_table, preaggregated))
    totals = spark.read.schema(preaggregated.schema).parquet(
        f"{output_path}/{_DAY_TOTALS}"
    )

    reports = {
        "rice_ball_units": (
            standing.category_units(totals, category),
            layouts.CATEGORY_UNITS,
        ),
        "average_unit_price": (
            standing.average_unit_price(totals, categories, amount="amount"),
            layouts.AVERAGE_PRICE,
        ),
        "total_sales": (standing.total_sales_by_location(totals), layouts.TOTAL_SALES),
        "daily_weekday_share": (
            standing.daily_weekday_share(totals, categories, amount="amount"),
            layouts.WEEKDAY_SHARE,
        ),
    }
    for name, (report, layout) in reports.items():
        run.complete(name, partial(write_report, report, layout=layout))
    daily_sales = standing.daily_sales_by_location(
        totals, locations, categories, amount="amount"
    )
    run.complete(
        _DAILY_SALES,
        partial(
            write_report, daily_sales, layout=layouts.DAILY_SALES, partition_by="label"
        ),
    )
    run.finish()
    return _compute_control_totals(
        spark, output_path, list(reports), list(locations.values())
    )


def is_finished(spark: SparkSession, output_path: str) -> bool:
    """Return whether all reports in ``output_path`` are complete and come from the same run."""
    run_ids = files.list_names(spark, f"{output_path}/_runs")
    return bool(run_ids) and files.exists(
        spark, f"{output_path}/_runs/{run_ids[-1]}/finished"
    )


class _ResumableRun:
    """Track a run's progress with marker files.

    Resumes the latest run if it was interrupted and has the same signature; otherwise starts a new
    one. A step is complete only once its marker is written.
    """

    def __init__(
        self, spark: SparkSession, output_path: str, signature: dict[str, Any]
    ):
        self._spark = spark
        self._output_path = output_path
        last_run_id = max(
            map(int, files.list_names(spark, f"{output_path}/_runs")), default=0
        )
        self._marks = f"{output_path}/_runs/{last_run_id:06d}"
        was_interrupted = self._is_marked("started") and not self._is_marked("finished")
        if (
            not was_interrupted
            or files.read_record(spark, f"{self._marks}/started") != signature
        ):
            self._marks = f"{output_path}/_runs/{last_run_id + 1:06d}"
            files.publish_record(spark, f"{self._marks}/started", signature)

    def complete(self, step_dir: str, write_fn: Callable[[str], object]) -> None:
        """Write ``step_dir`` with ``write_fn`` and mark it complete, unless already marked."""
        if not self._is_marked(step_dir):
            write_fn(f"{self._output_path}/{step_dir}")
            files.publish_record(self._spark, f"{self._marks}/{step_dir}")

    def finish(self) -> None:
        """Mark the run as finished so that it is not resumed."""
        files.publish_record(self._spark, f"{self._marks}/finished")

    def _is_marked(self, name: str) -> bool:
        return files.exists(self._spark, f"{self._marks}/{name}")


def _fingerprint_input(spark: SparkSession, input_path: str) -> int | None:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    listing = spark.read.format("binaryFile").load(input_path, recursiveFileLookup=True)
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _preaggregate_lines(
    lines: DataFrame, reported_categories: Sequence[str]
) -> DataFrame:
    """Aggregate lines by store, date and category, grouping unreported categories under null."""
    category = F.when(in_categories(reported_categories), F.col("category_name"))
    return lines.groupBy(
        *standing.DAILY_SALES_KEY, category.alias("category_name")
    ).agg(
        F.sum("quantity").alias("quantity"),
        F.sum(to_wide_decimal(revenue())).alias("amount"),
        F.sum("line_total").alias("line_total"),
    )


def _compute_control_totals(
    spark: SparkSession, output_path: str, reports: Sequence[str], labels: Sequence[str]
) -> DataFrame:
    """Count the written lines and sum their last field for each report and label."""
    report_dfs = [
        read_text_lines(spark, f"{output_path}/{name}").withColumn(
            "report", F.lit(name)
        )
        for name in reports
    ]
    daily_sales_path = f"{output_path}/{_DAILY_SALES}"
    if any(
        name.startswith("label=") for name in files.list_names(spark, daily_sales_path)
    ):
        report_dfs.append(
            spark.read.schema("value string, label string").text(
                daily_sales_path, lineSep="\n"
            )
        )
    # Add a null placeholder row per report and label so that empty ones appear in the result.
    report_names = F.explode(F.lit([*reports, *labels]))
    report_dfs.append(spark.range(1, numPartitions=1).select(F.lit(None), report_names))
    last_field = F.substring_index(F.substring_index("value", "\t", -1), ":", -1)
    # Sum as decimal because floating-point sums depend on row order.
    control_total = sum_or_zero(last_field.try_cast("decimal(38,16)")).cast("double")
    return (
        reduce(DataFrame.union, report_dfs)
        .groupBy("report")
        .agg(F.count("value").alias("line_count"), control_total.alias("control_total"))
    )
