"""Personalised PageRank over the item co-occurrence graph.

With edge weights W, their row sums D and damping a, the scores are proportional to D x, where x
solves (D - a W) x = restart. That system is symmetric positive definite, so the conjugate gradient
method converges in far fewer iterations than power iteration.

Short baskets are aggregated into weighted edges. A long basket is never exploded into pairs: an
auxiliary variable holds the sum over its items, and each item receives that sum minus its own term.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cooccurrence import Baskets
from tillroll.operators.linear import solve_sparse
from tillroll.storage.scratch import Workspace, materialize


def personalised_pagerank(
    baskets: Baskets, seeds: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Return ``item``, ``is_seed`` and ``score`` for every item that co-occurs with another.

    Random walks restart uniformly at the items in the single column of ``seeds``. Scores sum to 1
    and are exactly 0 for unreachable items. The result is empty if the graph contains no seed.
    """
    with Workspace() as workspace:
        edges = workspace.store(
            baskets.short_pairs().groupBy("item_a", "item_b").count()
        )
        items = materialize(_index_items(edges, baskets.long, seeds))
        # Items use non-negative matrix indices, and long baskets use negative ones.
        memberships = baskets.long.select(
            "item", (-1 - F.col("basket")).alias("column")
        )
        solution = solve_sparse(
            workspace.store(_build_equations(items, memberships, damping)),
            _build_transition_entries(items, edges, memberships, damping),
        )
    seed_count = items.filter("is_seed").count()
    raw_score = F.greatest(F.col("solution") * F.col("degree"), F.lit(0.0))
    return (
        items.join(solution, "row")
        .filter(F.lit(seed_count > 0))
        .select(
            "item", "is_seed", (raw_score * (1 - damping) / seed_count).alias("score")
        )
    )


def _index_items(
    edges: DataFrame, long_baskets: DataFrame, seeds: DataFrame
) -> DataFrame:
    """Return ``row``, ``degree``, the ``long_baskets`` count and ``is_seed`` per connected item."""
    short_degrees = edges.select(
        F.explode(F.array("item_a", "item_b")), "count", F.lit(0)
    )
    long_degrees = long_baskets.select("item", F.col("length") - 1, F.lit(1))
    return (
        short_degrees.union(long_degrees)
        .toDF("item", "degree", "long_baskets")
        .groupBy("item")
        .agg(
            F.sum("degree").alias("degree"), F.sum("long_baskets").alias("long_baskets")
        )
        .filter(F.col("degree") > 0)
        .join(
            seeds.toDF("item").distinct().withColumn("is_seed", F.lit(True)),
            "item",
            "left",
        )
        .fillna({"is_seed": False})
        .withColumn("row", F.monotonically_increasing_id())
    )


def _build_equations(
    items: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    diagonal = F.col("degree") + damping * F.col("long_baskets")
    item_equations = items.select("row", diagonal, F.col("is_seed").cast("double"))
    basket_equations = memberships.select(
        "column", F.lit(damping), F.lit(0.0)
    ).distinct()
    return item_equations.union(basket_equations).toDF("row", "diagonal", "right_side")


def _build_transition_entries(
    items: DataFrame, edges: DataFrame, memberships: DataFrame, damping: float
) -> DataFrame:
    item_indices = items.select("item", "row")
    item_edges = (
        edges.join(item_indices.toDF("item_a", "row"), "item_a")
        .join(item_indices.toDF("item_b", "column"), "item_b")
        .select("row", "column", "count")
    )
    basket_edges = memberships.join(item_indices, "item").select(
        "row", "column", F.lit(1)
    )
    symmetric_indices = F.stack(F.lit(2), "row", "column", "column", "row").alias(
        "row", "column"
    )
    entry = (-damping * F.col("count")).alias("entry")
    return item_edges.union(basket_edges).select(symmetric_indices, entry)
