"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import integer_divide

# Spark auto-broadcasts only a few megabytes; a far larger broadcast still beats a full shuffle.
BROADCAST_BYTES = 200 * 2**20
# Broadcast size estimates: overhead per row, and fixed size per value excluding string contents.
_ROW_BYTES = 40
_VALUE_BYTES = 8
# Approximate number of key ranges pushed down to a scan for data skipping.
_NUM_KEY_RANGES = 16
# Maximum number of salt values per group.
_NUM_SALTS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table of numbers, dates and strings fits in a broadcast."""
    string_sizes = (
        F.octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    )
    fixed_size = F.lit(_ROW_BYTES + _VALUE_BYTES * len(df.columns))
    (total_bytes,) = df.agg(
        F.sum(sum(map(F.zeroifnull, string_sizes), fixed_size))
    ).first()
    return (total_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table fits, and a sort-merge join otherwise.

    In the sort-merge join, AQE splits the other side's hot keys across tasks.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def filter_by_keys(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose integer ``key`` occurs in the materialized ``lookup`` table.

    The keys are also summarised as a few range predicates. These let a Parquet scan skip files
    outside the ranges, so looking up recent lines does not read the whole history.
    """
    if df.isEmpty():
        return df.limit(0)
    keys = lookup.select(key)
    min_key, max_key = keys.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return df.limit(0)
    width = (max_key - min_key) // _NUM_KEY_RANGES + 1
    ranges = (
        keys.groupBy(integer_divide(key, width)).agg(F.min(key), F.max(key)).collect()
    )
    is_in_range = reduce(
        or_, (F.col(key).between(low, high) for _, low, high in ranges)
    )
    return df.filter(is_in_range).join(broadcast_if_small(keys), key, "left_semi")


def with_group_aggregates(
    df: DataFrame, by: Sequence[str], *aggregates: Column, spread_by: str
) -> DataFrame:
    """Add group aggregates to each row, like a window but without moving a group to one partition.

    The join is salted by the ``spread_by`` column, which should vary within a group. Aggregates
    are replicated only for the salts present in their group. Rows with a null in ``by`` are dropped.
    """
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), _NUM_SALTS))
    groups = salted.groupBy(*by).agg(*aggregates, F.collect_set("salt").alias("salt"))
    return salted.join(
        groups.withColumn("salt", F.explode("salt")), [*by, "salt"]
    ).drop("salt")
