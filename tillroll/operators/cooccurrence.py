"""Exact item co-occurrence counts for baskets of any size.

A basket of n items has n * (n - 1) / 2 pairs, so a single very long basket could dominate the
workload. Only short baskets are therefore exploded into all their pairs. Long baskets are stored
as one row per item, and each analysis uses its own exact method to count them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.lines import require
from tillroll.storage.scratch import Workspace, materialize

MAX_SHORT_BASKET_ITEMS = 32
# Baskets are hashed into this many buckets to detect skew. A bucket is skewed if its row count
# exceeds twice the median plus the margin.
_BUCKETS = 2**16
_SKEW_MARGIN = 1000
_ITEMS_PER_TILE = 64


@dataclass(frozen=True)
class Baskets:
    """Baskets split by their length."""

    # One row per short basket: its distinct ``items`` in ascending order.
    short: DataFrame
    # One row per long ``basket`` and ``item``, with the basket's ``length`` in items.
    long: DataFrame

    def count(self) -> int:
        """Return the total number of baskets."""
        return self.short.count() + self.long.select("basket").distinct().count()

    def short_pairs(self) -> DataFrame:
        """Return one row per co-occurrence in a short basket, with ``item_a`` < ``item_b``."""
        later_items = F.slice("items", F.col("index") + 2, F.size("items"))
        return (
            self.short.filter(F.size("items") > 1)
            .select("items", F.posexplode("items").alias("index", "item_a"))
            .select("item_a", F.explode(later_items).alias("item_b"))
        )


def split_baskets(
    df: DataFrame,
    key: Sequence[str],
    item_col: str,
    max_short_items: int = MAX_SHORT_BASKET_ITEMS,
) -> Baskets:
    """Group null-free rows into baskets; those with over ``max_short_items`` items are long."""
    # Salt potentially oversized baskets by item to distribute them across all tasks.
    salt = F.when(_may_be_oversized(df, key), F.col(item_col)).alias("spread")
    is_long = F.col("spread").isNotNull() | (F.size("items") > max_short_items)
    groups = materialize(
        df.groupBy(*key, salt)
        .agg(F.sort_array(F.collect_set(item_col)).alias("items"))
        .select("items", F.when(is_long, F.struct(*key)).alias("long_key"))
    )
    long_items = require(groups, "long_key").select(
        "long_key", F.explode("items").alias("item")
    )
    with Workspace() as workspace:
        lengths = long_items.groupBy("long_key").agg(F.count("*").alias("length"))
        basket_ids = workspace.store(
            lengths.withColumn("basket", F.monotonically_increasing_id())
        )
        return Baskets(
            short=groups.filter(F.col("long_key").isNull()).select("items"),
            long=materialize(long_items.join(basket_ids, "long_key").drop("long_key")),
        )


def find_frequent_pairs(baskets: Baskets, min_count: int) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_count`` baskets.

    ``baskets_a`` and ``baskets_b`` count the baskets with each item, ``shared`` those with both.

    Each item defers its ``min_count - 1`` longest baskets, and no pair is generated from a basket
    that both items have deferred. A frequent pair must occur in at least one other basket, so it
    still becomes a candidate. Its skipped baskets are then counted by intersecting the two
    deferred lists. As a result, the very longest baskets generate no pairs at all.
    """
    short_occurrences = baskets.short.select(F.explode("items").alias("item"))
    items = materialize(
        short_occurrences.union(baskets.long.select("item"))
        .groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_count)
    )
    basket_items = baskets.long.join(items, "item", "left_semi")
    # Spark also applies the rank limit before the shuffle, so a common item causes no skew.
    longest_first = Window.partitionBy("item").orderBy(F.desc("length"), "basket")
    deferred = (
        basket_items.withColumn("rank", F.row_number().over(longest_first))
        .filter(F.col("rank") < min_count)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("aside"))
    )
    items = materialize(
        items.join(deferred, "item", "left").withColumn(
            "aside", F.coalesce("aside", F.array())
        )
    )
    basket_items = baskets.long.join(items, "item").select(
        "basket", "item", F.array_contains("aside", F.col("basket")).alias("is_aside")
    )
    skipped_count = F.size(F.array_intersect("aside_a", "aside_b"))
    return (
        baskets.short_pairs()
        .union(_long_basket_pairs(basket_items))
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("met"))
        .join(items.toDF("item_a", "baskets_a", "aside_a"), "item_a")
        .join(items.toDF("item_b", "baskets_b", "aside_b"), "item_b")
        .withColumn("shared", F.col("met") + skipped_count)
        .filter(F.col("shared") >= min_count)
        .select("item_a", "item_b", "baskets_a", "baskets_b", "shared")
    )


def _may_be_oversized(df: DataFrame, key: Sequence[str]) -> Column:
    """Build a predicate matching all baskets too large for one row, with a few false positives.

    It uses the row count of the basket's hash bucket. Unlike a join with per-basket lengths, this
    avoids shuffling the rows, and the driver collects at most one row per bucket.
    """
    bucket = F.pmod(F.xxhash64(*key), _BUCKETS)
    large_buckets = df.groupBy(bucket).count().filter(F.col("count") > _SKEW_MARGIN)
    sizes = dict(large_buckets.collect())
    median_size = median(sizes.get(index, 0) for index in range(_BUCKETS))
    return bucket.isin(
        [index for index in sizes if sizes[index] > 2 * median_size + _SKEW_MARGIN]
    )


def _long_basket_pairs(basket_items: DataFrame) -> DataFrame:
    """Generate pairs from long baskets, except where both items have deferred the basket.

    A basket's active (non-deferred) items are hashed into tiles to distribute work across tasks.
    """
    active = basket_items.filter(~F.col("is_aside"))
    tiles = active.groupBy("basket").agg(
        F.ceil(F.count("*") / _ITEMS_PER_TILE).alias("tiles")
    )
    tiled_items = active.join(tiles, "basket").select(
        "basket",
        F.pmod(F.xxhash64("item"), "tiles").alias("tile"),
        F.col("item").alias("active"),
    )
    replicated_items = basket_items.join(tiles, "basket").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    # Set the partition count explicitly, or AQE would coalesce the tiles based on input size.
    num_partitions = int(
        basket_items.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["basket", "tile"]
    return (
        replicated_items.repartition(num_partitions, *join_keys)
        .join(tiled_items.repartition(num_partitions, *join_keys), join_keys)
        .filter(F.col("is_aside") | (F.col("active") < F.col("item")))
        .select(F.least("active", "item"), F.greatest("active", "item"))
    )
