"""Parser for POS exports: headerless UTF-8 lines of 20 unquoted, comma-separated fields.

Spark's CSV reader is not used because it only validates the columns left after column pruning,
whereas a line must be classified as valid or malformed consistently across all reports.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tillroll.functions.dates import has_valid_weekday, try_make_date
from tillroll.functions.text import (
    parse_int32,
    strip_byte_order_mark,
    strip_carriage_return,
)
from tillroll.schema import EXPORT_FIELDS, SALE_COLUMNS

OnMalformed = Literal["fail", "drop"]

_MEASURES = ("unit_price", "quantity", "line_total")
_VALIDATED_NUMERIC_FIELDS = ("year", "month", "day", "weekday", *_MEASURES)
# Patterns for field values that are always valid, regardless of the other fields.
_FAST_PATH_FIELD_PATTERNS = {
    "year": "[1-9][0-9]{3}",
    "month": "(?:0[1-9]|1[0-2])",
    "day": "(?:0[1-9]|1[0-9]|2[0-8])",
    "weekday": "[1-7]",
    **dict.fromkeys(_MEASURES, "-?[0-9]{1,9}"),
    "category_name": "[^,\r][^,]*+",
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a file, or recursively from a directory. LF is the only line separator."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True)


def read_pos(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "fail"
) -> DataFrame:
    """Read an export file or directory as typed sale lines. See ``parse_pos``."""
    lines = read_text_lines(spark, path).select("_metadata.file_path", "value")
    return parse_pos(lines, on_malformed)


def parse_pos(
    lines: DataFrame,
    on_malformed: OnMalformed = "fail",
    text_column: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse raw lines into the 21 sale columns, passing through the columns in ``keep``.

    ``"drop"`` filters out malformed lines. ``"fail"`` fails the query on any malformed line,
    regardless of downstream projections or filters. See ``inspect_lines`` for the validation rules.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}")
    inspected = inspect_lines(lines, text_column)
    is_valid = F.col("reason").isNull()
    if on_malformed == "drop":
        return inspected.filter(is_valid).select(*keep, *SALE_COLUMNS)
    raw_row_json = F.to_json(F.struct(*lines.columns))
    error = F.raise_error(
        F.format_string("malformed sale line (%s): %s", "reason", raw_row_json)
    )
    parsed_line = F.when(is_valid, F.struct(*keep, *SALE_COLUMNS)).otherwise(error)
    return inspected.select(_expand_struct_once(parsed_line))


def find_malformed(lines: DataFrame, text_column: str = "value") -> DataFrame:
    """Return malformed raw lines with ``field_count`` and ``reason`` from ``inspect_lines``."""
    candidates = lines.filter(
        ~F.col(text_column).rlike(_fast_path_line_pattern()).eqNullSafe(True)
    )
    return (
        inspect_lines(candidates, text_column)
        .filter(F.col("reason").isNotNull())
        .select(*lines.columns, "field_count", "reason")
    )


def inspect_lines(lines: DataFrame, text_column: str = "value") -> DataFrame:
    """Add the sale columns, ``field_count`` and ``reason`` to every raw line, batch or streaming.

    Leading byte-order marks and trailing carriage returns are stripped; nothing else is trimmed.
    ``reason`` is null for valid lines. Otherwise it names the first failed check:

    - ``wrong_field_count``: the line does not have exactly 20 fields.
    - ``empty_category``: the category name is empty.
    - ``bad_date``: year, month and day do not form a valid date in the years 1000 to 9999.
    - ``bad_weekday``: the weekday is not an integer from 1 to 7.
    - ``bad_measure``: price, quantity or line total is not a 32-bit integer.

    An unparseable hour, minute or second becomes null and does not invalidate the line.
    """
    # Extract the first and last fields before splitting, so filters on store or category can be
    # pushed down and the lines they reject are never split.
    pushdown_cols = {
        "location": strip_byte_order_mark(F.substring_index(text_column, ",", 1)),
        "category_name": strip_carriage_return(F.substring_index(text_column, ",", -1)),
    }
    other_fields = [
        name
        for name in EXPORT_FIELDS.names
        if name not in (*pushdown_cols, *_VALIDATED_NUMERIC_FIELDS)
    ]
    return (
        lines.withColumns(pushdown_cols)
        .select(
            "*",
            _expand_struct_once(F.struct(F.split(text_column, ",").alias("fields"))),
        )
        .select(
            "*",
            _expand_struct_once(
                F.struct(*map(_parse_field, _VALIDATED_NUMERIC_FIELDS))
            ),
        )
        .select(
            "*",
            *map(_parse_field, other_fields),
            try_make_date(F.col("year"), F.col("month"), F.col("day")).alias(
                "sale_date"
            ),
            F.size("fields").alias("field_count"),
        )
        .select(
            *lines.columns,
            *SALE_COLUMNS,
            "field_count",
            _rejection_reason().alias("reason"),
        )
    )


def _expand_struct_once(struct_col: Column) -> Column:
    """Expand a struct into columns that are evaluated only once per row.

    The optimiser inlines a regular projection into every filter that references it, which would
    split each line a dozen times. Filters on a generator's output are not pushed below it.
    """
    return F.inline(F.array(struct_col))


def _fast_path_line_pattern() -> str:
    """Build a regex matching most valid lines and no malformed ones, at half the cost of parsing."""
    field_patterns = (
        _FAST_PATH_FIELD_PATTERNS.get(name, "[^,]*+") for name in EXPORT_FIELDS.names
    )
    return rf"\A{','.join(field_patterns)}\z"


def _parse_field(name: str) -> Column:
    text = F.get("fields", EXPORT_FIELDS.names.index(name))
    data_type = EXPORT_FIELDS[name].dataType
    return (
        text if data_type == StringType() else parse_int32(text).cast(data_type)
    ).alias(name)


def _rejection_reason() -> Column:
    price, quantity, total = (F.col(name) for name in _MEASURES)
    return (
        F.when(
            ~F.col("field_count").eqNullSafe(len(EXPORT_FIELDS)), "wrong_field_count"
        )
        .when(F.col("category_name") == "", "empty_category")
        .when(F.col("sale_date").isNull(), "bad_date")
        .when(F.col("weekday").isNull() | ~has_valid_weekday(), "bad_weekday")
        .when(price.isNull() | quantity.isNull() | total.isNull(), "bad_measure")
    )
