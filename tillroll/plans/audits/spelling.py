"""Audits of category names, store names and barcodes, based on totals per distinct spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero, sum_where
from tillroll.functions.text import barcode_error, clean_location, normalise_nfkc
from tillroll.operators import require


def find_category_variants(lines: DataFrame, category_sets: DataFrame) -> DataFrame:
    """Find names outside a set that differ from a member only in character width or whitespace."""
    members = category_sets.select(
        "set_name", F.col("category_name").alias("member")
    ).distinct()
    spelling_totals = _totals_by(require(lines, "category_name"), "category_name").toDF(
        "spelling", "line_count", "missed_sales"
    )
    return (
        spelling_totals.withColumn("plain", normalise_nfkc("spelling"))
        .join(members.withColumn("plain", normalise_nfkc("member")), "plain")
        .join(
            members.toDF("set_name", "spelling"), ["set_name", "spelling"], "left_anti"
        )
        .select("set_name", "member", "spelling", "line_count", "missed_sales")
    )


def merge_location_variants(lines: DataFrame) -> DataFrame:
    """Aggregate sales by normalised store name, merging spelling variants.

    ``phantom_sales`` is the amount recorded under any spelling other than ``clean_location``.
    """
    is_variant = F.col("location") != F.col("clean_location")
    return (
        _totals_by(require(lines, "location"), "location")
        .withColumn("clean_location", clean_location())
        .groupBy("clean_location")
        .agg(
            F.count("*").alias("spellings"),
            F.sum("line_count").alias("line_count"),
            F.sum("total_sales").alias("total_sales"),
            sum_where(is_variant, "total_sales").alias("phantom_sales"),
        )
    )


def find_invalid_barcodes(lines: DataFrame) -> DataFrame:
    """Return each invalid barcode with its ``problem``, line count, store count and total sales."""
    return (
        _totals_by(
            lines.filter(barcode_error("jan_code").isNotNull()), "jan_code", "location"
        )
        .groupBy("jan_code", barcode_error("jan_code").alias("problem"))
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("location").alias("location_count"),
            F.sum("total_sales").alias("total_sales"),
        )
    )


def _totals_by(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.count("*").alias("line_count"), sum_or_zero("line_total").alias("total_sales")
    )
