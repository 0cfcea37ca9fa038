"""Association mining over receipts. Each product or category is counted once per receipt."""

import math
from collections.abc import Iterable
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.measures import in_categories, safe_divide
from tillroll.functions.text import area_type, is_non_empty
from tillroll.operators import filter_categories
from tillroll.operators.cooccurrence import find_frequent_pairs, split_baskets
from tillroll.operators.pagerank import personalised_pagerank
from tillroll.plans.baskets.receipts import filter_purchases
from tillroll.schema import RECEIPT_KEY
from tillroll.storage.scratch import Workspace, materialize


def compute_category_lift(
    lines: DataFrame, categories: Iterable[str] = NUTRITION_CATEGORIES
) -> DataFrame:
    """Compute confidence and lift from each non-target category to ``categories``, per area type.

    ``lift`` above 1 means the category's receipts contain a target category more often than the
    area's receipts overall. Each receipt's collected set and each area's window partition are
    bounded by the number of categories in the chain.
    """
    is_target = in_categories(categories)
    other_categories = F.collect_set(F.when(~is_target, F.col("category_name")))
    # Also count every receipt under a null sentinel category to get the area's baseline rate.
    categories_with_sentinel = F.array_append(
        other_categories, F.lit(None).cast("string")
    )
    baseline_rate = F.max(F.when(F.col("category_name").isNull(), F.col("confidence")))
    return (
        filter_purchases(lines)
        .groupBy(*RECEIPT_KEY)
        .agg(
            categories_with_sentinel.alias("listed"),
            F.max(is_target).alias("has_target"),
        )
        .select(area_type(), "has_target", "listed")
        .withColumn("category_name", F.explode("listed"))
        .groupBy("area_type", "category_name")
        .agg(
            F.count("*").alias("receipts"),
            F.count_if("has_target").alias("with_target"),
        )
        .withColumn("confidence", safe_divide("with_target", "receipts"))
        .withColumn(
            "lift",
            safe_divide(
                "confidence", baseline_rate.over(Window.partitionBy("area_type"))
            ),
        )
        .filter(F.col("category_name").isNotNull())
    )


def mine_category_itemsets(
    lines: DataFrame, min_receipts: int = 5, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Mine all frequent category itemsets that meet both ``min_receipts`` and ``min_support``.

    Parallel FP-growth avoids enumerating each receipt's subsets. The set collected per receipt is
    bounded by the number of categories in the chain, regardless of receipt length.
    """
    baskets = (
        filter_purchases(lines)
        .filter(is_non_empty("category_name"))
        .groupBy(*RECEIPT_KEY)
        .agg(F.collect_set("category_name").alias("items"))
        .select("items")
    )
    with Workspace() as workspace:
        baskets = workspace.store(baskets)
        receipt_count = max(baskets.count(), 1)
        min_count = max(min_receipts, math.ceil(min_support * receipt_count))
        # FP-growth takes a fraction and rounds the count up; subtract 0.5 to get exactly min_count.
        model = FPGrowth(minSupport=min((min_count - 0.5) / receipt_count, 1.0)).fit(
            baskets
        )
        return materialize(
            model.freqItemsets.filter(F.col("freq") >= min_count).select(
                F.sort_array("items").alias("categories"),
                F.size("items").alias("set_size"),
                F.col("freq").alias("receipts"),
                (F.col("freq") / receipt_count).alias("support"),
            )
        )


def mine_pair_rules(lines: DataFrame, min_receipts: int = 5) -> DataFrame:
    """Return confidence and lift for product pairs found on at least ``min_receipts`` receipts."""
    baskets = split_baskets(_filter_product_purchases(lines), RECEIPT_KEY, "jan_code")
    pair_count = F.col("shared")
    count_a = F.col("baskets_a")
    count_b = F.col("baskets_b")
    return find_frequent_pairs(baskets, min_receipts).select(
        F.col("item_a").alias("jan_code_a"),
        F.col("item_b").alias("jan_code_b"),
        count_a.alias("receipts_a"),
        count_b.alias("receipts_b"),
        pair_count.alias("receipts_both"),
        safe_divide(pair_count, count_a).alias("confidence_a_to_b"),
        safe_divide(pair_count, count_b).alias("confidence_b_to_a"),
        safe_divide(
            pair_count * float(baskets.count()), count_a.cast("double") * count_b
        ).alias("lift"),
    )


def compute_affinity_scores(
    lines: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    damping: float = 0.85,
) -> DataFrame:
    """Score each product's affinity to ``categories`` using personalised PageRank.

    Scores are the stationary distribution of a random walk that moves to a co-purchased product
    with probability ``damping`` and otherwise restarts at a product in ``categories``.
    """
    purchases = _filter_product_purchases(lines)
    seeds = filter_categories(purchases, categories).select("jan_code")
    scores = personalised_pagerank(
        split_baskets(purchases, RECEIPT_KEY, "jan_code"), seeds, damping
    )
    return scores.toDF("jan_code", "is_target", "score")


def _filter_product_purchases(lines: DataFrame) -> DataFrame:
    return filter_purchases(lines).filter(is_non_empty("jan_code"))
