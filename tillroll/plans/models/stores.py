"""Store clustering by category mix and peer-based assortment recommendations."""

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.defaults import NUTRITION_CATEGORIES
from tillroll.functions.measures import array_literal, safe_divide
from tillroll.functions.text import is_non_empty
from tillroll.operators import filter_categories, require
from tillroll.operators.joins import with_group_aggregates
from tillroll.operators.ranking import with_running_total
from tillroll.storage.scratch import Workspace, materialize


def cluster_by_category_mix(
    lines: DataFrame,
    num_clusters: int = 6,
    min_lines: int = 50,
    starts: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster stores with at least ``min_lines`` sale lines by their share of lines per category.

    Each cluster is named after its first store, and ``distance`` is a store's Euclidean distance to
    its centroid. K-means runs to convergence from ``starts`` seeds, and the lowest-cost fit is used.
    """
    profiles = _build_store_profiles(lines).filter(F.col("line_count") >= min_lines)
    nearest_cluster = _clusters_by_distance(
        profiles, num_clusters, range(seed, seed + starts)
    )[0]
    assignments = profiles.select(
        "location", "line_count", F.inline(F.array(nearest_cluster))
    )
    cluster_name = F.min("location").alias("cluster_name")
    return with_group_aggregates(
        assignments, ["cluster"], cluster_name, spread_by="location"
    ).select("location", "line_count", "cluster_name", "distance")


def rank_nearest_clusters(
    lines: DataFrame, num_clusters: int = 6, starts: int = 8, seed: int = 1
) -> DataFrame:
    """Rank all clusters by distance for stores of any size; ``choice`` 0 is the store's own cluster.

    The fit weights stores by line count, because a small store's category mix is mostly noise.
    """
    profiles = _build_store_profiles(lines)
    active_profiles = profiles.filter(F.col("line_count") > 0)
    sorted_clusters = _clusters_by_distance(
        active_profiles, num_clusters, range(seed, seed + starts), weight="line_count"
    )
    rankings = profiles.select(
        "location",
        "line_count",
        F.posexplode(sorted_clusters["cluster"]).alias("choice", "cluster"),
    )
    cluster_name = F.min(F.when(F.col("choice") == 0, F.col("location"))).alias(
        "cluster_name"
    )
    named_rankings = with_group_aggregates(
        rankings, ["cluster"], cluster_name, spread_by="location"
    )
    return named_rankings.select("location", "line_count", "cluster_name", "choice")


def recommend_assortment(
    lines: DataFrame,
    clusters: DataFrame,
    categories: Iterable[str] = NUTRITION_CATEGORIES,
    count: int = 5,
    lookback_days: int = 28,
) -> DataFrame:
    """Return, for each store, the top ``count`` products sold by its peers that it does not sell.

    ``clusters`` comes from ``rank_nearest_clusters``. Peers come from the store's own cluster, then
    from the next nearest if there are too few candidates. A product in ``categories`` qualifies if the
    store has never sold it and a peer has within the last ``lookback_days``. ``peer_stores`` counts
    the peers that sell it, and ``expected_units`` scales their units to the store's line count.
    """
    store_products = materialize(
        filter_categories(lines, categories)
        .filter(is_non_empty("jan_code") & (F.col("quantity") > 0))
        .groupBy("location", "jan_code")
        .agg(F.sum("quantity").alias("units"), F.max("sale_date").alias("last_sold"))
    )
    cluster_rankings = materialize(clusters)
    is_own_cluster = F.col("choice") == 0
    ranked_products = _rank_cluster_products(
        store_products, cluster_rankings.filter(is_own_cluster), lookback_days
    )
    cluster_line_counts = (
        cluster_rankings.filter(is_own_cluster)
        .groupBy("cluster_name")
        .agg(F.sum("line_count").alias("lines"))
    )
    start_positions = ranked_products.groupBy("cluster_name").agg(
        F.min("position").alias("top")
    )
    # For a store that sells n products, the best candidates are within a cluster's top n + count,
    # so join on those positions only instead of pairing the store with every product.
    product_counts = store_products.groupBy("location").agg(
        F.count("*").alias("stocked")
    )
    candidate_positions = F.sequence(
        "top", F.col("top") + F.zeroifnull("stocked") + (count - 1)
    )
    peer_line_count = F.col("lines") - F.when(
        is_own_cluster, F.col("line_count")
    ).otherwise(0)

    def row_number_by(*partition_cols: str) -> Column:
        return F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("choice", "position")
        )

    return (
        cluster_rankings.join(product_counts, "location", "left")
        .join(cluster_line_counts.join(start_positions, "cluster_name"), "cluster_name")
        .withColumn("position", F.explode(candidate_positions))
        .join(ranked_products, ["cluster_name", "position"])
        .join(store_products, ["location", "jan_code"], "left_anti")
        .withColumn("mention", row_number_by("location", "jan_code"))
        .filter(F.col("mention") == 1)
        .withColumn("rank", row_number_by("location"))
        .filter(F.col("rank") <= count)
        .withColumn(
            "expected_units",
            safe_divide("peer_units", peer_line_count) * F.col("line_count"),
        )
        .select(
            "location",
            "rank",
            "jan_code",
            "cluster_name",
            "peer_stores",
            "expected_units",
        )
    )


def _clusters_by_distance(
    profiles: DataFrame, num_clusters: int, seeds: Sequence[int], weight: str = ""
) -> Column:
    """Fit k-means and return an array column of (``distance``, ``cluster``) structs, nearest first."""
    if profiles.count() < 2:
        return F.array(
            F.struct(F.lit(0.0).alias("distance"), F.lit(0).alias("cluster"))
        )
    centroid_vectors = _fit_best_kmeans(
        profiles, num_clusters, seeds, weight
    ).clusterCenters()
    centroids = array_literal(
        [
            {"mean": vector.tolist(), "square": vector @ vector}
            for vector in centroid_vectors
        ],
        "array<struct<mean: array<double>, square: double>>",
    )

    def compute_distance(centroid: Column, cluster_id: Column) -> Column:
        def add_term(acc: Column, entry: Column) -> Column:
            return acc + entry["share"] * (
                entry["share"] - 2 * centroid["mean"][entry["category"]]
            )

        squared_distance = F.greatest(
            F.aggregate("profile", centroid["square"], add_term), F.lit(0.0)
        )
        return F.struct(
            F.sqrt(squared_distance).alias("distance"), cluster_id.alias("cluster")
        )

    return F.sort_array(F.transform(centroids, compute_distance))


def _fit_best_kmeans(
    profiles: DataFrame, num_clusters: int, seeds: Sequence[int], weight: str
) -> KMeansModel:
    """Return the lowest-cost k-means model. Fits run concurrently, as each is a series of small Spark jobs."""
    # Spark has no SQL function to build a sparse vector, so parse one from JSON in VectorUDT's layout.
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.col("categories").alias("size"),
        F.col("profile.category").alias("indices"),
        F.col("profile.share").alias("values"),
    )
    vector = F.from_json(F.to_json(F.array(vector_struct)), ArrayType(VectorUDT()))[0]
    features = materialize(profiles.select("line_count", vector.alias("features")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails on sparse vectors if there are fewer stores than clusters.
        params = {"solver": "row", "maxIter": 1000, "tol": 1e-9, "weightCol": weight}
        return KMeans(k=num_clusters, seed=seed, **params).fit(features)

    with ThreadPoolExecutor(len(seeds)) as pool:
        inherit_session = inheritable_thread_target(features.sparkSession)
        futures = [pool.submit(inherit_session(fit), seed) for seed in seeds]
    return min(
        (future.result() for future in futures),
        key=lambda model: model.summary.trainingCost,
    )


def _rank_cluster_products(
    store_products: DataFrame, assignments: DataFrame, lookback_days: int
) -> DataFrame:
    """Rank each cluster's recently sold products by units. ``position`` does not reset between clusters."""
    products = (
        store_products.join(assignments, "location")
        .groupBy("cluster_name", "jan_code")
        .agg(
            F.sum("units").alias("peer_units"),
            F.count("*").alias("peer_stores"),
            F.max("last_sold").alias("last_sold"),
        )
        .filter(
            F.col("last_sold")
            > store_products.select(F.max("last_sold")).scalar() - lookback_days
        )
    )
    sort_keys = ["cluster_name", F.desc("peer_units"), "jan_code"]
    return with_running_total(products, sort_keys, "peer_units")


def _build_store_profiles(lines: DataFrame) -> DataFrame:
    """Return each store's ``line_count`` and ``profile``, the ``share`` of each ``category`` it sells.

    Categories are indexed from 0, and ``categories`` is the number of categories across the chain.
    """
    with Workspace() as workspace:
        sold_category = F.when(F.col("quantity") > 0, F.col("category_name")).alias(
            "name"
        )
        line_counts = workspace.store(
            require(lines, "location").groupBy("location", sold_category).count()
        )
        category_names = (
            require(line_counts, "name")
            .select("name", F.lit(1).alias("one"))
            .distinct()
        )
        indexed_categories = with_running_total(category_names, ["name"], "one")
        category_index = (F.col("position") - 1).cast("int").alias("category")
        profile_entry = F.when(F.isnotnull("name"), F.struct(category_index, "count"))
        profiles = (
            line_counts.join(indexed_categories, "name", "left")
            .groupBy("location")
            .agg(
                F.zeroifnull(F.sum(profile_entry["count"])).alias("line_count"),
                F.sort_array(F.collect_list(profile_entry)).alias("profile"),
                F.max("grand_total").alias("categories"),
            )
        )

        def to_share(entry: Column) -> Column:
            share = entry["count"] / F.col("line_count")
            return F.struct(entry["category"].alias("category"), share.alias("share"))

        return materialize(
            profiles.withColumn("profile", F.transform("profile", to_share))
        )
