"""Connected components by alternating large-star and small-star operations.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of a chain, and the edge count never increases. Neighbours
are only aggregated to their minimum, never collected, so high-degree nodes are safe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import with_group_aggregates
from tillroll.storage.scratch import Workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a two-column edge list with its ``component``.

    A component is identified by its smallest node. Nodes with only self-loops are excluded.
    """
    workspace = Workspace()
    current_edges = workspace.store(_to_undirected_edges(edges))
    while True:
        nodes = workspace.store(_summarise_neighbourhoods(current_edges))
        if nodes.filter(~F.col("is_in_star")).isEmpty():
            workspace.release(keep_last=1)
            return nodes.select("node", F.col("smallest").alias("component"))
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        joined = current_edges.join(nodes, F.col("low") == F.col("node"))
        large_star = joined.select("high", "smallest").distinct()
        # Small-star: connect each node and its smaller neighbours to their minimum.
        root = F.min("smallest").alias("root")
        with_roots = with_group_aggregates(
            large_star, ["high"], root, spread_by="smallest"
        )
        source_node = F.coalesce(F.nullif("smallest", "root"), "high")
        current_edges = workspace.store(
            _to_undirected_edges(with_roots.select(source_node, "root"))
        )
        workspace.release(keep_last=1)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
        .distinct()
    )


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node and its neighbours, and flag star centres and leaves."""
    smaller_neighbour_count = F.count_if(F.col("low") != F.col("node"))
    return (
        edges.select(F.explode(F.array("low", "high")).alias("node"), "low")
        .groupBy("node")
        .agg(
            F.min("low").alias("smallest"),
            ((smaller_neighbour_count == 0) | (F.count("*") == 1)).alias("is_in_star"),
        )
    )
