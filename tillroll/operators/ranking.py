"""Exact ranks and quantiles that never sort a whole group in one task.

Each operator splits the sort range into blocks and takes a prefix sum of the block weights. This
gives every block's starting offset, so blocks can then be ranked independently.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import ColumnOrName, array_literal, integer_divide
from tillroll.storage.scratch import Workspace, materialize

# 32-bit values fall into at most 65,536 blocks of at most 65,536 distinct values.
_VALUE_BLOCK_BITS = 16
# Bit width of the sampling hash, chosen so that subtracting two hashes cannot overflow.
_SAMPLE_KEY_BITS = 62


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight: ColumnOrName | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute ``total_weight``, named ``quantiles`` of an integer column and ``sums`` per group.

    The quantile for a fraction above 0 is the smallest value whose cumulative weight reaches that
    fraction of the total. Weights must be positive and default to 1 per row.
    """
    sums = {"total_weight": F.lit(1) if weight is None else weight, **(sums or {})}
    histogram = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(*(F.sum(expr).alias(name) for name, expr in sums.items()))
    ).select(
        F.struct(*by).alias("group"),
        F.shiftright(value_col, _VALUE_BLOCK_BITS).alias("block"),
        value_col,
        *sums,
    )

    def reaches(running_weight: Column, fraction: Fraction) -> Column:
        return (
            running_weight * fraction.denominator
            >= F.col("total_weight") * fraction.numerator
        )

    contains_quantile = (
        reaches(F.col("block_end"), fraction) & ~reaches(F.col("block_start"), fraction)
        for fraction in quantiles.values()
    )
    quantile_blocks = _block_bounds(histogram, list(sums)).filter(
        reduce(or_, contains_quantile)
    )
    block_window = Window.partitionBy("group", "block").orderBy(value_col)
    return (
        histogram.select(
            "group", "block", value_col, F.col("total_weight").alias("weight")
        )
        .join(quantile_blocks, ["group", "block"])
        .withColumn("so_far", F.col("block_start") + F.sum("weight").over(block_window))
        .groupBy("group", *sums)
        .agg(
            *(
                F.min(
                    F.when(reaches(F.col("so_far"), fraction), F.col(value_col))
                ).alias(name)
                for name, fraction in quantiles.items()
            )
        )
        .select("group.*", *sums, *quantiles)
    )


def exact_sample(
    df: DataFrame,
    by: Sequence[str],
    unit_cols: Sequence[str],
    fraction: Fraction,
    seed: int,
) -> DataFrame:
    """Sample exactly ``fraction`` of each group's units, rounded up, and return all their rows.

    A sampling unit is the rows of a group with equal ``unit_cols``. Units are ordered by a hash of
    their key and the seed, and the lowest are selected, so the sample is deterministic regardless
    of row order or retries. Only each group's cutoff key is joined back to ``df``.
    """
    unit_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *by, *unit_cols), 64 - _SAMPLE_KEY_BITS
    )
    sample_key = F.struct(unit_hash.alias("drawn"), *unit_cols)
    # The cutoff lies close to its expected value, so blocks double in width away from that point.
    # For n units, the block containing the cutoff then holds about sqrt(n) of them.
    offset = unit_hash - int(fraction * 2**_SAMPLE_KEY_BITS)
    block = F.signum(offset).cast("int") * F.ceil(F.log2(F.abs(offset) + 1))
    numerator, denominator = fraction.as_integer_ratio()
    sample_size = integer_divide(
        F.col("total_weight") * numerator + (denominator - 1), denominator
    )
    group = F.struct(*by).alias("group")
    block_window = Window.partitionBy("group", "block").orderBy("lot")
    with Workspace() as workspace:
        sample_keys = workspace.store(df.select(*by, *unit_cols).distinct()).select(
            group,
            block.alias("block"),
            sample_key.alias("lot"),
            F.lit(1).alias("total_weight"),
        )
        cutoff_blocks = workspace.store(
            _block_bounds(sample_keys, ["total_weight"])
            .filter(
                (F.col("block_start") < sample_size)
                & (sample_size <= F.col("block_end"))
            )
            .select(
                "group",
                "block",
                (sample_size - F.col("block_start")).alias("places_left"),
            )
        )
        cutoffs = materialize(
            sample_keys.join(cutoff_blocks, ["group", "block"])
            .withColumn("place", F.row_number().over(block_window))
            .filter(F.col("place") == F.col("places_left"))
            .select("group", F.col("lot").alias("last_lot"))
        )
    is_same_group = [F.col(name).eqNullSafe(F.col("group")[name]) for name in by]
    return df.join(
        cutoffs, [*is_same_group, sample_key <= F.col("last_lot")], "left_semi"
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add a 1-based ``position``, and an integer column's ``running_total`` and ``grand_total``.

    ``order_by`` is a global ordering and must have no ties. The blocks are Spark's range
    partitions, and only their counts and sums are collected to the driver.
    """
    partitioned = df.repartitionByRange(*order_by)
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    block_stats = blocks.groupBy("block").agg(F.count("*"), F.sum(value_col)).collect()
    counts = {block: count for block, count, _ in block_stats}
    totals = {block: total for block, _, total in block_stats}

    def get_block_offset(amounts: dict[int, int]) -> Column:
        ordered = (amounts.get(block, 0) for block in range(max(amounts, default=0)))
        return array_literal(list(accumulate(ordered, initial=0)), "array<bigint>")[
            F.col("block")
        ]

    block_window = Window.partitionBy("block").orderBy(*order_by)
    return blocks.select(
        *df.columns,
        (get_block_offset(counts) + F.row_number().over(block_window)).alias(
            "position"
        ),
        (get_block_offset(totals) + F.sum(value_col).over(block_window)).alias(
            "running_total"
        ),
        F.lit(sum(totals.values())).cast("bigint").alias("grand_total"),
    )


def _block_bounds(df: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Return the cumulative weight at each block's start and end, with its group's ``sums``."""
    group_window = Window.partitionBy("group")
    block_end = F.sum("total_weight").over(group_window.orderBy("block"))
    return (
        df.groupBy("group", "block")
        .agg(*(F.sum(name).alias(name) for name in sums))
        .select(
            "group",
            "block",
            (block_end - F.col("total_weight")).alias("block_start"),
            block_end.alias("block_end"),
            *(F.sum(name).over(group_window).alias(name) for name in sums),
        )
    )
