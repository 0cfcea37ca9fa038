"""Check basket co-occurrence counts against brute-force subset enumeration."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal
from tests.made_up import make_sale
from tillroll.operators import cooccurrence
from tillroll.operators.cooccurrence import find_frequent_pairs, split_baskets
from tillroll.plans.baskets.associations import mine_category_itemsets


@pytest.mark.parametrize(("short_items", "min_shared"), [(0, 3), (4, 5), (32, 1)])
def test_pair_counts_are_exact_for_any_basket_size_threshold(
    spark, short_items, min_shared
):
    rng = random.Random(6)
    lengths = [1, 2, 3, 4, 5, 8] * 20 + [150] * 7
    baskets = [
        rng.choices(range(10 if length < 9 else 130), k=length) for length in lengths
    ]
    item_counts = Counter(item for basket in baskets for item in set(basket))
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(set(basket)), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(rows, "id int, item int")
    split = split_baskets(df, ["id"], "item", short_items)
    assert split.count() == len(baskets)
    assert_rows_equal(
        find_frequent_pairs(split, min_shared),
        [
            (a, b, item_counts[a], item_counts[b], n)
            for (a, b), n in pair_counts.items()
            if n >= min_shared
        ],
    )


def test_pair_counts_are_exact_for_small_baskets_in_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "_BUCKETS", 3)
    small_basket_rows = [
        (basket_id, item) for basket_id in range(30) for item in (0, 1 + basket_id % 2)
    ]
    df = spark.createDataFrame(
        small_basket_rows + [(99, 0), (99, 1)] * 1000, "id int, item int"
    )
    split = split_baskets(df, ["id"], "item")
    assert 0 < split.short.count() < 30 and split.count() == 31
    assert_rows_equal(
        find_frequent_pairs(split, 5), [(0, 1, 31, 16, 16), (0, 2, 31, 15, 15)]
    )


def test_counts_large_baskets_without_exploding_pairs(spark):
    # Four baskets of 100,000 items contain 20 billion pairs, of which two occur in a fifth basket.
    large_df = spark.range(400_000).select(F.col("id") % 4, F.expr("id div 4"))
    single_item_df = spark.range(100_000).select(F.col("id") + 10, "id")
    small_df = spark.createDataFrame(
        [(5, 1), (5, 2), (6, 2), (6, 3)], "id long, item long"
    )
    split = split_baskets(
        small_df.union(large_df).union(single_item_df), ["id"], "item"
    )
    assert_rows_equal(find_frequent_pairs(split, 5), [(1, 2, 6, 7, 5), (2, 3, 7, 6, 5)])


@pytest.mark.parametrize(
    ("min_support", "needed"), [(Fraction(1, 500), 5), (Fraction(7, 100), 21)]
)
def test_mines_category_itemsets_of_every_size(table, min_support, needed):
    rng = random.Random(7)
    baskets = [rng.choices("aabbcdefg🍙ｚ", k=rng.randint(1, 7)) for _ in range(300)]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, 8)
        for itemset in combinations(sorted(set(basket)), size)
    )
    lines = [
        make_sale(receipt_id=str(basket_id), category_name=category)
        for basket_id, basket in enumerate(baskets)
        for category in basket
    ]
    ignored_lines = [make_sale(receipt_id=None), make_sale(quantity=-1)]
    ignored_lines += [make_sale(category_name=""), make_sale(category_name=None)]
    assert_rows_equal(
        mine_category_itemsets(
            table("receipt_lines", lines + ignored_lines), min_support=min_support
        ),
        [
            (list(itemset), len(itemset), n, n / 300)
            for itemset, n in itemset_counts.items()
            if n >= needed
        ],
    )


def test_returns_no_itemsets_below_minimum_receipt_count(table):
    lines_df = table("receipt_lines", [make_sale(receipt_id=str(i)) for i in range(4)])
    assert mine_category_itemsets(lines_df).collect() == []
