"""Compute metrics for all named category sets in a single pass.

Sets can overlap, so lines are aggregated by category before joining to the sets. This avoids
duplicating each line for every set it belongs to.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import has_valid_weekday
from tillroll.functions.measures import safe_divide, revenue, sum_or_zero
from tillroll.operators import require, with_nested_shares
from tillroll.storage.scratch import materialize


def select_labelled_set_lines(
    lines: DataFrame, category_sets: DataFrame, labels: DataFrame, set_name: str
) -> DataFrame:
    """Filter lines to one category set and the labelled stores, adding each store's ``label``."""
    set_members = category_sets.filter(F.col("set_name") == set_name)
    labelled_lines = lines.join(set_members, "category_name", "left_semi").join(
        labels, "location"
    )
    return labelled_lines.select("label", *lines.columns)


def summarise_category_sets(lines: DataFrame, category_sets: DataFrame) -> DataFrame:
    """Compute units, sales, sales share and mean price per category set and store."""
    measures = {
        "units": F.col("quantity"),
        "set_sales": F.col("line_total"),
        "revenue": revenue(),
    }
    valid_lines = require(lines, "location", "unit_price", "quantity", "line_total")
    return _aggregate_by_set(
        valid_lines, category_sets, ["location"], measures, "set_sales"
    ).select(
        "set_name",
        "location",
        "units",
        "set_sales",
        F.col("total").alias("total_sales"),
        safe_divide("set_sales", "total").alias("share"),
        safe_divide("revenue", "units").alias("avg_unit_price"),
    )


def compute_weekday_shares_by_set(
    lines: DataFrame, category_sets: DataFrame
) -> DataFrame:
    """Compute each category set's daily and weekday revenue shares per store and date."""
    store_day_keys = ["location", "sale_date", "weekday"]
    valid_lines = require(lines, *store_day_keys, "unit_price", "quantity").filter(
        has_valid_weekday()
    )
    totals = _aggregate_by_set(
        valid_lines, category_sets, store_day_keys, {"part": revenue()}, "part"
    )
    return with_nested_shares(totals, ["set_name", "location", "weekday"]).select(
        "set_name",
        *store_day_keys,
        F.col("inner_share").alias("daily_share"),
        F.col("outer_share").alias("weekday_share"),
    )


def _aggregate_by_set(
    lines: DataFrame,
    category_sets: DataFrame,
    group_keys: Sequence[str],
    measures: Mapping[str, Column],
    total_measure: str,
) -> DataFrame:
    """Sum ``measures`` per category set and group.

    ``total`` is the sum of ``total_measure`` over all lines in the group, regardless of set.
    """
    set_members = category_sets.select("set_name", "category_name").distinct()
    sum_exprs = (F.sum(measure).alias(name) for name, measure in measures.items())
    category_totals = materialize(
        lines.groupBy(*group_keys, "category_name").agg(*sum_exprs)
    )
    # Explode each group to one row per set, without a shuffle, so sets with no sales are included.
    all_set_names = F.explode(category_sets.select(F.collect_set("set_name")).scalar())
    return (
        category_totals.groupBy(*group_keys)
        .agg(F.sum(total_measure).alias("total"))
        .withColumn("set_name", all_set_names)
        .unionByName(
            category_totals.join(set_members, "category_name"), allowMissingColumns=True
        )
        .groupBy("set_name", *group_keys)
        .agg(*(sum_or_zero(name).alias(name) for name in (*measures, "total")))
    )
