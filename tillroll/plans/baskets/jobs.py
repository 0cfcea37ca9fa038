"""Basket analysis jobs. Tables are written to ``output_path``, or to scratch space by default."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.baskets import associations, receipts, returns
from tillroll.sinks import write_table
from tillroll.sources import read_table
from tillroll.storage.scratch import output_or_scratch


def build_receipt_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write one row per receipt with its line count, product count, units and sales.

    Receipt-level queries can then avoid scanning sale lines. Redelivered lines are deduplicated.
    """
    summaries = receipts.summarise_receipts(
        read_table(spark, data_dir, "receipt_lines")
    )
    return write_table(summaries, output_or_scratch(spark, output_path))


def target_basket_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's receipts with and without a nutrition product.

    This shows whether the nutrition range attracts shoppers who spend more overall.
    """
    return receipts.compare_baskets(read_table(spark, data_dir, "receipt_lines"))


def target_companion_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between nutrition products and every other category, per area type.

    Categories with a lift above 1 are candidates for adjacent shelf placement.
    """
    return associations.compute_category_lift(
        read_table(spark, data_dir, "receipt_lines")
    )


def frequent_category_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent category itemsets from receipts.

    The itemsets describe typical shopping trips. Counts are exact, and itemset size is unlimited.
    """
    return associations.mine_category_itemsets(
        read_table(spark, data_dir, "receipt_lines")
    )


def product_pair_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for product pairs that co-occur on at least five receipts.

    Lift and confidence in both directions identify candidates for bundles.
    """
    return associations.mine_pair_rules(read_table(spark, data_dir, "receipt_lines"))


def target_affinity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's affinity to the nutrition range on the co-purchase graph.

    Unlike pair rules, the scores also capture indirect associations. They sum to 1.
    """
    return associations.compute_affinity_scores(
        read_table(spark, data_dir, "receipt_lines")
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to a prior sale.

    A return with no matching sale at that store in the previous 30 days may indicate error or fraud.
    """
    return returns.matched_returns(read_table(spark, data_dir, "receipt_lines"))
