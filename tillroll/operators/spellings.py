"""Spelling correction for stores and categories, evaluated per distinct value, not per line.

Finding misspelt names requires a scan of the input. If a summary table already contains all names,
find them there and pass the result as ``corrections``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import clean_location, normalise_nfkc
from tillroll.operators.joins import broadcast_if_small
from tillroll.storage.scratch import materialize


def with_corrected_locations(
    df: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Replace each misspelt ``location`` with the canonical store name."""
    if corrections is None:
        corrections = find_misspelt_locations(df)
    return _apply_spelling_corrections(df, "location", corrections)


def with_corrected_categories(
    df: DataFrame, category_sets: DataFrame, corrections: DataFrame | None = None
) -> DataFrame:
    """Replace a ``category_name`` missing from ``category_sets`` with its first NFKC match there."""
    if corrections is None:
        corrections = find_misspelt_categories(df, category_sets)
    return _apply_spelling_corrections(df, "category_name", corrections)


def find_misspelt_locations(df: DataFrame) -> DataFrame:
    """Return the ``location`` to ``mended`` mapping used by ``with_corrected_locations``."""
    spellings = df.select("location").distinct().withColumn("mended", clean_location())
    return _filter_misspellings(spellings, "location")


def find_misspelt_categories(df: DataFrame, category_sets: DataFrame) -> DataFrame:
    """Return the ``category_name`` to ``mended`` mapping used by ``with_corrected_categories``."""
    name = F.col("category_name")
    normalised = normalise_nfkc("category_name").alias("form")
    canonical_names = category_sets.select(name.alias("listed"), normalised)
    matches = (
        df.select(name)
        .distinct()
        .select(name, normalised)
        .join(canonical_names, "form")
    )
    corrected = F.when(F.bool_or(F.col("listed") == name), name).otherwise(
        F.min("listed")
    )
    return _filter_misspellings(
        matches.groupBy(name).agg(corrected.alias("mended")), "category_name"
    )


def _filter_misspellings(df: DataFrame, column: str) -> DataFrame:
    corrections = materialize(
        df.filter(F.col("mended") != F.col(column)).select(column, "mended")
    )
    return broadcast_if_small(corrections)


def _apply_spelling_corrections(
    df: DataFrame, column: str, corrections: DataFrame
) -> DataFrame:
    joined = df.join(corrections, column, "left")
    return joined.withColumn(column, F.coalesce("mended", column)).select(*df.columns)
