"""Clean all delivered export files into one reporting table and reconcile every input line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import sale_month
from tillroll.functions.measures import sum_or_zero, sum_where
from tillroll.functions.text import strip_byte_order_mark, strip_carriage_return
from tillroll.operators.joins import broadcast_if_small
from tillroll.operators.ranking import with_running_total
from tillroll.operators.spellings import (
    find_misspelt_categories,
    find_misspelt_locations,
    with_corrected_categories,
    with_corrected_locations,
)
from tillroll.plans.audits.amounts import is_price_outlier, compute_median_prices
from tillroll.schema import SALE_COLUMNS
from tillroll.sinks import write_table
from tillroll.sources.export_text import inspect_lines
from tillroll.storage.scratch import Workspace, materialize

_SOURCE_LINE_KEY = ["file_name", "line_no"]
_QUARANTINE_COLUMNS = [*_SOURCE_LINE_KEY, "line_text", "outcome"]
_RECONCILIATION_KEY = ["location", "sale_month", "category_name"]


def load_clean_table(
    exports: DataFrame,
    category_sets: DataFrame,
    table_path: str,
    quarantine_path: str,
    set_name: str = "nutrition",
) -> DataFrame:
    """Write valid lines with corrected store and category names, and quarantine the rest.

    A line's ``outcome`` is the first match among ``malformed``, ``redelivered`` (an earlier file
    has the same text), ``suspect_price`` (over a factor of ten from its category median) and
    ``kept``. Returns the line count, total sales and sales in the ``set_name`` category set per
    outcome, store and month.
    """
    is_valid = F.col("outcome") == "kept"
    members = (
        category_sets.filter(F.col("set_name") == set_name)
        .select("category_name")
        .distinct()
    )
    with Workspace() as workspace:
        lines = workspace.store(_parse_with_digest(exports))
        price_counts, totals = _aggregate_line_totals(lines, workspace)
        location_fixes = find_misspelt_locations(totals)
        category_fixes = find_misspelt_categories(totals, category_sets)

        def correct_names(df: DataFrame) -> DataFrame:
            return with_corrected_categories(
                with_corrected_locations(df, location_fixes),
                category_sets,
                category_fixes,
            )

        classified = _classify_lines(lines, price_counts, workspace)
        write_table(
            correct_names(
                classified.filter(is_valid).select(*_SOURCE_LINE_KEY, *SALE_COLUMNS)
            ),
            table_path,
        )
        rejected = workspace.store(
            classified.filter(~is_valid).select(
                *_QUARANTINE_COLUMNS, *_RECONCILIATION_KEY, "line_total"
            )
        )
        write_table(rejected.select(*_QUARANTINE_COLUMNS), quarantine_path)
        return materialize(
            correct_names(_build_reconciliation_entries(totals, rejected))
            .join(members.withColumn("is_member", F.lit(True)), "category_name", "left")
            .groupBy("outcome", "location", "sale_month")
            .agg(
                F.sum("lines").alias("line_count"),
                sum_or_zero("sales").alias("total_sales"),
                sum_where("is_member", "sales").alias("target_sales"),
            )
            .filter(F.col("line_count") > 0)
        )


def _parse_with_digest(exports: DataFrame) -> DataFrame:
    """Parse each line, adding a ``digest`` of its text and its file's ``position`` in delivery order.

    The columns used in aggregations are set to null for malformed lines, so that those lines do not
    affect any median price, store total or monthly total.
    """
    files = exports.groupBy("file_name").agg(
        F.min("delivered_at").alias("came"), F.count("*")
    )
    file_positions = with_running_total(
        files.toDF("file_name", "came", "n"), ["came", "file_name"], "n"
    )
    normalised_text = strip_carriage_return(strip_byte_order_mark("line_text"))
    agg_input_cols = [
        "location",
        "sale_date",
        "category_name",
        "unit_price",
        "line_total",
    ]
    return (
        inspect_lines(exports.select(*_SOURCE_LINE_KEY, "line_text"), "line_text")
        .join(
            broadcast_if_small(file_positions.select("file_name", "position")),
            "file_name",
        )
        .withColumns(
            {name: F.when(F.isnull("reason"), F.col(name)) for name in agg_input_cols}
        )
        .withColumns({"digest": F.md5(normalised_text), "sale_month": sale_month()})
    )


def _aggregate_line_totals(
    lines: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Aggregate line counts and sales by (category, price) and (store, month, category) in one pass."""
    grouping_sets = [["category_name", "unit_price"], _RECONCILIATION_KEY]
    aggregates = lines.groupingSets(
        grouping_sets, "unit_price", *_RECONCILIATION_KEY
    ).agg(
        F.when(F.grouping("unit_price") == 0, "prices")
        .otherwise("totals")
        .alias("tally"),
        F.count("*").alias("lines"),
        F.sum("line_total").alias("sales"),
    )
    stored = write_table(
        aggregates, workspace.new_path(lines.sparkSession), partition_by="tally"
    )
    return stored.filter(F.col("tally") == "prices"), stored.filter(
        F.col("tally") == "totals"
    )


def _classify_lines(
    lines: DataFrame, price_counts: DataFrame, workspace: Workspace
) -> DataFrame:
    """Assign each line an ``outcome`` before name correction. Duplicates are detected by digest."""
    duplicate_digests = workspace.store(
        lines.groupBy("digest")
        .agg(
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
        .filter(F.col("first_position") < F.col("last_position"))
    )
    outcome = (
        F.when(F.isnotnull("reason"), "malformed")
        .when(F.col("position") > F.col("first_position"), "redelivered")
        .when(is_price_outlier(), "suspect_price")
        .otherwise("kept")
    )
    return (
        lines.join(
            broadcast_if_small(compute_median_prices(price_counts, "lines")),
            "category_name",
            "left",
        )
        .join(broadcast_if_small(duplicate_digests), "digest", "left")
        .withColumn("outcome", outcome)
    )


def _build_reconciliation_entries(totals: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count all lines as ``kept``, then add offsetting entries to reclassify the ``rejected`` ones."""
    sign = F.col("sign")
    adjustments = rejected.withColumn("sign", F.explode(F.lit([-1, 1]))).select(
        F.when(sign < 0, "kept").otherwise(F.col("outcome")).alias("outcome"),
        *_RECONCILIATION_KEY,
        sign.alias("lines"),
        (sign * F.col("line_total")).alias("sales"),
    )
    return (
        totals.withColumn("outcome", F.lit("kept"))
        .select(*adjustments.columns)
        .union(adjustments)
    )
