"""Sums, weighted means and shares of a total.

All are built on sums, so partial aggregation reduces each task's rows to one per group before the
shuffle, and a skewed group costs no more than any other. Division by zero returns null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import (
    ColumnOrName,
    as_column,
    safe_divide,
    sum_or_zero,
    sum_where,
)


def add_up(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge ``changes`` into ``stored`` by summing the non-key columns of ``changes`` per key."""
    sums = (F.sum(name).alias(name) for name in changes.columns if name not in key)
    return stored.select(*changes.columns).union(changes).groupBy(*key).agg(*sums)


def weighted_mean(
    rows: DataFrame,
    by: Sequence[ColumnOrName],
    value: ColumnOrName,
    weight: ColumnOrName,
) -> DataFrame:
    """Compute ``weighted_total``, ``total_weight`` and their ratio ``mean`` per group.

    Rows with a null value contribute no weight.
    """
    value = as_column(value)
    weight = as_column(weight)
    return (
        rows.groupBy(*by)
        .agg(
            sum_or_zero(value * weight).alias("weighted_total"),
            sum_where(value.isNotNull(), weight).alias("total_weight"),
        )
        .withColumn("mean", safe_divide("weighted_total", "total_weight"))
    )


def conditional_totals(
    rows: DataFrame,
    by: Sequence[ColumnOrName],
    value: ColumnOrName,
    condition: ColumnOrName,
) -> DataFrame:
    """Compute each group's ``part``, the sum matching ``condition``, and ``total`` in one pass."""
    return rows.groupBy(*by).agg(
        sum_where(condition, value).alias("part"), sum_or_zero(value).alias("total")
    )


def share_of_total(
    rows: DataFrame,
    by: Sequence[ColumnOrName],
    value: ColumnOrName,
    condition: ColumnOrName,
) -> DataFrame:
    """Return ``conditional_totals`` with their unrounded ratio ``share``."""
    totals = conditional_totals(rows, by, value, condition)
    return totals.withColumn("share", safe_divide("part", "total"))


def nested_share(
    rows: DataFrame,
    outer: Sequence[str],
    inner: Sequence[ColumnOrName],
    value: ColumnOrName,
    condition: ColumnOrName,
) -> DataFrame:
    """Compute shares at two grains on the same row, such as per day and per weekday.

    Returns ``conditional_totals`` grouped by ``outer`` and ``inner``, with the columns added by
    ``with_nested_shares``.
    """
    return with_nested_shares(
        conditional_totals(rows, [*outer, *inner], value, condition), outer
    )


def with_nested_shares(totals: DataFrame, outer: Sequence[str]) -> DataFrame:
    """Add ``inner_share``, a row's ``part`` divided by its ``total``, and ``outer_share``.

    The outer share is a ratio of sums over the ``outer`` group, not a mean of the inner shares.
    Its window processes one row per inner group, never the underlying sale lines.
    """
    window = Window.partitionBy(*outer)
    return totals.withColumns(
        {
            "inner_share": safe_divide("part", "total"),
            "outer_share": safe_divide(
                F.sum("part").over(window), F.sum("total").over(window)
            ),
        }
    )
