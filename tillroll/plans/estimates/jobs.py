"""Estimation jobs. Tables are written to ``output_path``, or to scratch space by default."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.baskets.receipts import aggregate_receipts
from tillroll.plans.estimates import samples, sketches
from tillroll.sinks import write_table
from tillroll.sources import read_table
from tillroll.storage.scratch import output_or_scratch


def approx_category_set_reach(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Estimate the distinct receipt count per category set and month from stored sketches.

    Distinct counts are not additive across categories, but sketches are mergeable, so new sets do
    not require a rescan.
    """
    receipt_sketches = sketches.build_receipt_sketches(
        read_table(spark, data_dir, "receipt_lines")
    )
    stored_sketches = write_table(
        receipt_sketches, output_or_scratch(spark, output_path)
    )
    return sketches.estimate_set_reach(
        stored_sketches, read_table(spark, data_dir, "category_sets")
    )


def approx_receipt_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate receipt value quantiles for each store.

    The median, 90th and 99th percentiles help set thresholds for offers and reviews.
    """
    return sketches.estimate_receipt_value_quantiles(
        read_table(spark, data_dir, "receipt_lines")
    )


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which products make up at least 0.5% of a month's lines.

    Uses one frequent-items sketch per month instead of exact per-product counts. The error is at
    most 0.05% of the month's lines.
    """
    return sketches.estimate_best_sellers(read_table(spark, data_dir, "receipt_lines"))


def sample_receipts_by_location(
    spark: SparkSession, data_dir: str, output_path: str | None = None, seed: int = 1
) -> DataFrame:
    """Write all lines for a 10% sample of receipts, stratified by store.

    The sample is intended for audits and trial runs and is deterministic for a given ``seed``.
    Returns one row per sampled receipt.
    """
    lines = samples.sample_receipts(
        read_table(spark, data_dir, "receipt_lines"), seed=seed
    )
    return aggregate_receipts(write_table(lines, output_or_scratch(spark, output_path)))
