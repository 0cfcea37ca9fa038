"""Job entry points that run the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import is_non_empty
from tillroll.operators.spellings import with_corrected_locations
from tillroll.plans.models import (
    cannibalisation,
    demand,
    naming,
    pricing,
    propensity,
    stores,
)
from tillroll.sources import read_table


def like_for_like_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily units with the expected units for that store and date.

    Unlike chain totals, this measure is not affected by store openings or closures.
    """
    return demand.compute_like_for_like(read_table(spark, data_dir, "receipt_lines"))


def forecast_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a two-week forecast of each store's daily nutrition revenue.

    The last 14 dates are held out. The output includes actual sales and the store's mean as a baseline.
    """
    return demand.backtest_forecast(
        read_table(spark, data_dir, "receipt_lines"),
        read_table(spark, data_dir, "holiday_dates"),
    )


def target_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the last four weeks' visits by their probability of a nutrition purchase.

    The model uses only store, time and buyer features, so it could choose offers before any item is scanned.
    """
    return propensity.predict_purchase_propensity(
        read_table(spark, data_dir, "receipt_lines")
    )


def cluster_locations_by_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into at most six clusters by category mix.

    A store's name only gives its location; its category mix shows how customers use it.
    """
    return stores.cluster_by_category_mix(read_table(spark, data_dir, "receipt_lines"))


def recommend_store_assortment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five nutrition products for each store to add.

    Candidates are current best sellers at the most similar stores that this store has never sold.
    """
    lines = with_corrected_locations(read_table(spark, data_dir, "receipt_lines"))
    lines = lines.filter(is_non_empty("location"))
    return stores.recommend_assortment(lines, stores.rank_nearest_clusters(lines))


def price_elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each category's price elasticity from its products' weekly sales.

    An elasticity below -1 means that a price cut raises revenue.
    """
    return pricing.estimate_elasticities(read_table(spark, data_dir, "receipt_lines"))


def price_cut_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split a discounted product's unit uplift into incremental demand and cannibalised sales.

    A price cut that only shifts sales within the category loses margin without adding demand.
    """
    lines = with_corrected_locations(read_table(spark, data_dir, "receipt_lines"))
    return cannibalisation.estimate_price_cut_effects(
        cannibalisation.build_shelf_weeks(lines, by_shelf=True)
    )


def shelf_cut_cannibalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price cut cannibalisation from the back office's weekly shelf prices.

    Shelf prices record a cut even in weeks with no sales, so the estimated rates are far more precise.
    """
    shelf_weeks = with_corrected_locations(read_table(spark, data_dir, "shelf_weeks"))
    return cannibalisation.estimate_price_cut_effects(
        cannibalisation.deduplicate_shelf_weeks(shelf_weeks)
    )


def classify_item_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category of uncategorised and new products from their names.

    Uncategorised sales are missing from every category report. New names also serve as a holdout set.
    """
    return naming.suggest_categories(read_table(spark, data_dir, "receipt_lines"))
