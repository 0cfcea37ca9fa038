"""Product analysis jobs. Tables are written to ``output_path``, or to scratch space by default."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.products import availability, catalogue, launches, prices, rankings
from tillroll.sinks import write_table
from tillroll.sources import read_table
from tillroll.storage.scratch import output_or_scratch


def build_product_master(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the product master table derived from the sale lines.

    The chain has no other catalogue. Each barcode gets its latest name, maker and category.
    """
    products = catalogue.derive_product_master(
        read_table(spark, data_dir, "receipt_lines")
    )
    return write_table(products, output_or_scratch(spark, output_path))


def link_product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group barcodes that represent the same product across relaunches.

    A relaunch changes the name or the barcode and would otherwise split a product's history.
    """
    return catalogue.assign_product_families(
        read_table(spark, data_dir, "receipt_lines")
    )


def track_product_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each new product's weekly units, store count and category share.

    The repeat store count distinguishes sustained demand from an initial order.
    """
    return launches.compute_weekly_launch_metrics(
        read_table(spark, data_dir, "receipt_lines")
    )


def weighted_price_by_maker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each maker's mean price per unit within each category.

    This distinguishes premium makers from volume sellers.
    """
    return prices.compute_price_by_maker(read_table(spark, data_dir, "receipt_lines"))


def weighted_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unit price quartiles for each store and nutrition category.

    The quartiles are exact and, unlike the mean, robust to a few expensive products.
    """
    return prices.compute_price_quartiles(read_table(spark, data_dir, "receipt_lines"))


def build_price_history(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the validity periods of each product's prices at each store.

    There is no price list, so the periods are inferred from sales. They never overlap.
    """
    periods = prices.compute_price_history(read_table(spark, data_dir, "receipt_lines"))
    return write_table(periods, output_or_scratch(spark, output_path))


def price_and_mix_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each store's mean nutrition price into a price index and a mix index.

    A high mean calls for different action depending on whether mark-ups or product mix cause it.
    """
    return prices.decompose_price_and_mix(read_table(spark, data_dir, "receipt_lines"))


def markdowns_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue lost to markdowns by category and hour.

    Heavy evening markdowns on fresh food indicate over-ordering.
    """
    return prices.compute_markdowns(read_table(spark, data_dir, "receipt_lines"))


def top_target_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each store's top ten nutrition products by revenue.

    Stockouts of these products cost the store the most.
    """
    return rankings.rank_top_items(read_table(spark, data_dir, "receipt_lines"))


def abc_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative revenue: A for the first 80%, B for the next 15%, C for the rest.

    The class indicates how closely a product's stock should be monitored.
    """
    return rankings.assign_abc_classes(read_table(spark, data_dir, "receipt_lines"))


def maker_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure maker concentration per category and month.

    Each row has the leading maker and the Herfindahl index, an indicator of supply risk.
    """
    return rankings.compute_maker_concentration(
        read_table(spark, data_dir, "receipt_lines")
    )


def suspected_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag gaps in a product's sales that suggest a stockout.

    Only the store's trading days count, and slow sellers need a longer gap to be flagged.
    """
    return availability.find_sales_gaps(read_table(spark, data_dir, "receipt_lines"))


def rice_ball_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rice ball stock that meets demand on 90% of days, per store and weekday.

    Rice balls have a one-day shelf life, so orders must balance waste against stockouts.
    """
    return availability.compute_stock_levels(
        read_table(spark, data_dir, "receipt_lines")
    )
