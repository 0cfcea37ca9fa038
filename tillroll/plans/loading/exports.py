"""Validate export files: detect malformed lines, invalid files and duplicate deliveries.

The input is raw lines with their source metadata: ``file_name``, ``line_no``, ``delivered_at`` and
``line_text``, as in the ``export_lines`` table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import to_wide_decimal
from tillroll.functions.text import strip_byte_order_mark, strip_carriage_return
from tillroll.operators.joins import broadcast_if_small, with_group_aggregates
from tillroll.sinks import write_table
from tillroll.sources import find_malformed, parse_pos
from tillroll.storage.scratch import materialize

_FINGERPRINT_WORDS = 3


def valid_lines(exports: DataFrame) -> DataFrame:
    """Parse the valid lines into typed sale lines, keeping ``file_name`` and ``line_no``."""
    return parse_pos(exports, "drop", "line_text", keep=["file_name", "line_no"])


def malformed_lines(exports: DataFrame) -> DataFrame:
    """Return the raw malformed lines with file, line number, ``field_count`` and ``reason``."""
    return find_malformed(
        exports.select("file_name", "line_no", "line_text"), "line_text"
    )


def load_with_quarantine(
    exports: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Write valid lines to a typed table, quarantine the rest and return the quarantined lines."""
    write_table(valid_lines(exports), table_path)
    return write_table(malformed_lines(exports), quarantine_path)


def load_valid_files(exports: DataFrame, table_path: str) -> DataFrame:
    """Write the typed sale lines, rejecting any file that contains a malformed line.

    Returns one row per file with its total and malformed line counts, first malformed line number,
    ``accepted`` flag, and ``loaded_lines`` as counted in the written table.
    """
    errors_by_file = materialize(
        malformed_lines(exports)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("malformed"),
            F.min("line_no").alias("first_malformed_line_no"),
        )
    )
    rejected_files = broadcast_if_small(errors_by_file.select("file_name"))
    table = write_table(
        valid_lines(exports.join(rejected_files, "file_name", "left_anti")), table_path
    )
    return (
        _count_lines_per_file(exports, "line_count")
        .join(errors_by_file, "file_name", "left")
        .join(_count_lines_per_file(table, "loaded"), "file_name", "left")
        .select(
            "file_name",
            "line_count",
            F.zeroifnull("malformed").alias("malformed_lines"),
            "first_malformed_line_no",
            F.col("malformed").isNull().alias("accepted"),
            F.zeroifnull("loaded").alias("loaded_lines"),
        )
    )


def find_duplicate_files(exports: DataFrame) -> DataFrame:
    """Return each file with ``is_repeat`` and the earliest ``original_file`` with the same lines.

    Line order, byte-order marks and line endings are ignored; how often a line occurs is not.
    Files are compared by line count and by sums of three 64-bit hashes of each line. The sums are
    order-independent, so no lines are shuffled and files can be of any size.
    """
    normalized_text = strip_carriage_return(strip_byte_order_mark("line_text"))
    hash_sums = (
        F.sum(to_wide_decimal(F.xxhash64(F.lit(seed), normalized_text)))
        for seed in range(_FINGERPRINT_WORDS)
    )
    fingerprints = materialize(
        exports.groupBy("file_name").agg(
            F.count("*").alias("line_count"),
            F.array(*hash_sums).alias("fingerprint"),
            F.min("delivered_at").alias("delivered_at"),
        )
    )
    content_key = ["line_count", "fingerprint"]
    original_file = F.min(F.struct("delivered_at", "file_name"))["file_name"].alias(
        "original_file"
    )
    is_duplicate = F.col("original_file") != F.col("file_name")
    return with_group_aggregates(
        fingerprints, content_key, original_file, spread_by="file_name"
    ).select(
        "file_name", "line_count", "original_file", is_duplicate.alias("is_repeat")
    )


def find_redelivered_store_days(exports: DataFrame) -> DataFrame:
    """Return the store days found in multiple files, which reveals near-duplicate deliveries.

    ``later_lines`` and ``later_sales`` are what files delivered after the day's ``first_file`` add
    to every report. Lines without a store are excluded.
    """
    store_day_key = ["location", "sale_date"]
    first_delivery = F.min(F.struct("delivered_at", "file_name", "lines", "sales"))
    return (
        parse_pos(exports, "drop", "line_text", keep=["file_name", "delivered_at"])
        .filter(F.col("location") != "")
        .groupBy(*store_day_key, "file_name")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.count("*").alias("lines"),
            F.sum("line_total").alias("sales"),
        )
        .groupBy(*store_day_key)
        .agg(
            F.count("*").alias("file_count"),
            first_delivery["file_name"].alias("first_file"),
            F.sum("sales").alias("total_sales"),
            (F.sum("lines") - first_delivery["lines"]).alias("later_lines"),
            (F.sum("sales") - first_delivery["sales"]).alias("later_sales"),
        )
        .filter(F.col("file_count") > 1)
    )


def _count_lines_per_file(lines: DataFrame, output_column: str) -> DataFrame:
    return lines.groupBy("file_name").agg(F.count("*").alias(output_column))
