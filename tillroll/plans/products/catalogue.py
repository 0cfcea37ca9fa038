"""A product catalogue derived from the denormalised product attributes on sale lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero
from tillroll.functions.text import is_non_empty
from tillroll.operators import require
from tillroll.operators.components import connected_components
from tillroll.operators.joins import with_group_aggregates
from tillroll.storage.scratch import materialize

_PRODUCT_ATTRIBUTES = ["item_name", "maker", "category_name"]


def derive_product_master(lines: DataFrame) -> DataFrame:
    """Return each barcode's latest name, maker and category, first and last sale dates, and name count.

    Each attribute is resolved independently to its latest non-empty value. Ties are broken by the
    highest line count on that date, then by code point order.
    """

    def has_value_for(attribute: str) -> Column:
        return (F.col("detail") == attribute) & is_non_empty("value")

    # Negate the date and line count so that min() picks the latest, then most frequent, value.
    sort_key = F.struct(-F.unix_date("sale_date"), -F.col("lines"), "value")
    return (
        require(lines, "sale_date")
        .filter(is_non_empty("jan_code"))
        .groupBy("jan_code", "sale_date", *_PRODUCT_ATTRIBUTES)
        .count()
        .unpivot(
            ["jan_code", "sale_date", "count"], _PRODUCT_ATTRIBUTES, "detail", "value"
        )
        .groupBy("jan_code", "detail", "value", "sale_date")
        .agg(F.sum("count").alias("lines"))
        .groupBy("jan_code", "detail", "value")
        .agg(
            F.min("sale_date").alias("first_sold"),
            F.max("sale_date").alias("sale_date"),
            F.max_by("lines", "sale_date").alias("lines"),
        )
        .groupBy("jan_code")
        .agg(
            *(
                F.min(F.when(has_value_for(attribute), sort_key))["value"].alias(
                    attribute
                )
                for attribute in _PRODUCT_ATTRIBUTES
            ),
            F.min("first_sold").alias("first_sold"),
            F.max("sale_date").alias("last_sold"),
            F.count_if(has_value_for("item_name")).alias("name_count"),
        )
    )


def assign_product_families(lines: DataFrame) -> DataFrame:
    """Return each barcode's product family across name and barcode changes, with its size and units.

    Barcodes that were ever sold under the same maker and name share an edge, and each connected
    component is a family. ``family_code`` is the family's lowest barcode.
    """
    name_keys = ["maker", "item_name"]
    barcode_names = materialize(
        lines.filter(is_non_empty("jan_code"))
        .groupBy("jan_code", *name_keys)
        .agg(sum_or_zero("quantity").alias("units"))
    )
    # Link each barcode to the lowest one with the same maker and name to avoid generating all pairs.
    valid_names = barcode_names.filter(
        is_non_empty("maker") & is_non_empty("item_name")
    )
    first_code = F.min("jan_code").alias("first_code")
    edges = with_group_aggregates(
        valid_names, name_keys, first_code, spread_by="jan_code"
    )
    components = connected_components(edges.select("jan_code", "first_code"))
    products = (
        barcode_names.groupBy("jan_code")
        .agg(F.sum("units").alias("units"))
        .join(components.withColumnRenamed("node", "jan_code"), "jan_code", "left")
        .withColumn("family_code", F.coalesce("component", "jan_code"))
    )
    family_aggs = F.count("*").alias("family_size"), F.sum("units").alias(
        "family_units"
    )
    families = with_group_aggregates(
        products, ["family_code"], *family_aggs, spread_by="jan_code"
    )
    return families.select("jan_code", "family_code", "family_size", "family_units")
