"""Product category classification from item names.

Japanese names have no reliable word boundaries, so names are tokenised into character n-grams of
length one to four. Each n-gram votes for the categories it appears in, with more weight the more
specific it is to one category. Product type terms therefore outweigh brands and flavours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import is_non_empty
from tillroll.operators import require
from tillroll.operators.holdout import split_last_days
from tillroll.operators.joins import broadcast_if_small
from tillroll.storage.scratch import materialize

_NGRAM_LENGTHS = [1, 2, 3, 4]
# Pseudocount added to each n-gram's total, so that a single occurrence does not get full weight.
_PRIOR_COUNT = 1.0
# Exponent applied to a category's share of an n-gram's occurrences to get its vote weight.
_SHARPNESS = 2


def suggest_categories(lines: DataFrame, holdout_days: int = 56) -> DataFrame:
    """Return ``predicted_category`` for names uncategorised or first seen in the last ``holdout_days``.

    New names are excluded from training, so their ``known_category`` can be used to measure accuracy.
    A name's known category is its most frequent category by line count.
    """
    category_sort_key = F.when(
        is_non_empty("category_name"), F.struct(-F.col("count"), "category_name")
    )
    names = materialize(
        require(lines, "sale_date")
        .filter(is_non_empty("item_name"))
        .groupBy("item_name", "category_name")
        .agg(
            F.count("*").alias("count"),
            F.min("sale_date").alias("first"),
            F.max("sale_date").alias("last"),
        )
        .groupBy("item_name")
        .agg(
            F.min(category_sort_key)["category_name"].alias("known_category"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
        )
    )
    existing_names, new_names = split_last_days(
        names, "first", holdout_days, end_of="last"
    )
    has_category = F.col("known_category").isNotNull()
    names_to_score = new_names.union(existing_names.filter(~has_category)).select(
        "item_name", "known_category"
    )
    return with_predicted_category(names_to_score, existing_names.filter(has_category))


def with_predicted_category(names: DataFrame, training_data: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to distinct names, using ``known_category`` as the training label.

    Names with no known n-gram get the most frequent category, or null if ``training_data`` is empty.
    """
    smoothed_total = F.sum("count").over(Window.partitionBy("fragment")) + _PRIOR_COUNT
    # Common n-grams occur in most names. Materialize the votes so they can be broadcast, avoiding join skew.
    votes = materialize(
        _extract_ngrams(
            training_data.select("item_name", F.col("known_category").alias("category"))
        )
        .groupBy("fragment", "category")
        .count()
        .select(
            "fragment",
            "category",
            # Integer sums do not depend on row order, which keeps tie-breaking deterministic.
            ((F.col("count") / smoothed_total) ** _SHARPNESS * 1e9)
            .cast("bigint")
            .alias("vote"),
        )
    )
    top_category = F.min(F.struct(-F.col("vote"), "category"))["category"]
    predictions = (
        _extract_ngrams(names.select("item_name"))
        .join(broadcast_if_small(votes), "fragment")
        .groupBy("name_id", "category")
        .agg(F.sum("vote").alias("vote"))
        .groupBy("name_id")
        .agg(top_category.alias("winner"))
    )
    fallback_category = (
        training_data.groupBy("known_category")
        .count()
        .toDF("category", "vote")
        .select(top_category)
    )
    return names.join(
        predictions, F.xxhash64("item_name") == F.col("name_id"), "left"
    ).select(
        *names.columns,
        F.coalesce("winner", fallback_category.scalar()).alias("predicted_category"),
    )


def _extract_ngrams(names: DataFrame) -> DataFrame:
    """Return one row per name and distinct n-gram (``fragment``). Names can be long, so they are hashed."""
    # The lookahead matches at every position, so overlapping n-grams are extracted in one pass.
    ngram_arrays = (
        F.regexp_extract_all(
            F.lower("item_name"), F.lit(rf"(?U)(?=(\S{{{length}}}))\S"), 1
        )
        for length in _NGRAM_LENGTHS
    )
    return (
        names.withColumn("name_id", F.xxhash64("item_name"))
        .withColumn("fragment", F.explode(F.array_distinct(F.concat(*ngram_arrays))))
        .drop("item_name")
    )
