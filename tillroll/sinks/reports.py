"""Write reports as directories of headerless UTF-8 text files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import ColumnOrName, as_column
from tillroll.sinks.replacing import overwrite_writer


@dataclass(frozen=True)
class Layout:
    """A report's output format: the row formatting expression and the per-file sort columns."""

    line: Callable[[], Column]
    order: tuple[str, ...]


def concat_fields(separator: str, *cols: ColumnOrName) -> Column:
    """Concatenate columns with ``separator``. Nulls become empty strings to keep field positions."""
    string_cols = (F.coalesce(as_column(col).cast("string"), F.lit("")) for col in cols)
    return F.concat_ws(separator, *string_cols)


def with_report_line(report: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``report_line`` column with each row formatted as ``write_report`` writes it."""
    return report.withColumn("report_line", layout.line())


def write_report(
    report: DataFrame, path: str, layout: Layout, partition_by: str | None = None
) -> None:
    """Overwrite the report at ``path``. Each task writes its own file, sorted by ``layout.order``.

    If ``partition_by`` is set, output is partitioned into ``<column>=<value>`` directories.
    """
    partition_cols = [partition_by] if partition_by else []
    # Sort by the partition column first, or the writer re-sorts by it and loses the layout order.
    lines = report.sortWithinPartitions(*partition_cols, *layout.order).select(
        *partition_cols, layout.line()
    )
    overwrite_writer(lines, path, partition_by).text(path, lineSep="\n")
