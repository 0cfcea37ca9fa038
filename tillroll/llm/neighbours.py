"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is assigned to one bucket per hash table, and a query probes its nearest buckets in
each. Queries and vectors are cogrouped by bucket and scored exactly; large buckets are split into
tiles. The probe count is tuned empirically: a brute-force search gives the ground truth for a
sample of queries, and the count is increased until the sample reaches the target recall.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.batches import DEFAULT_SLICE_SIZE, to_list_array, with_arrow_columns
from tillroll.llm.cross_polytope import CrossPolytopeTables
from tillroll.operators.joins import broadcast_if_small
from tillroll.storage.scratch import Workspace, materialize

# Approximate number of vectors, and of queries, scored together in one tile.
TILE_ROWS = 2048
# A query's results from the tiles of large buckets are pre-aggregated in up to this many groups.
_MERGE_PARTITIONS = 1024
_NEAREST_SCHEMA = "query_id bigint, part bigint, nearest array<struct<minus_score: double, id: bigint>>"


class NeighbourIndex:
    """A materialized index for ``k``-nearest-neighbour search.

    Rows are excluded from both indexing and querying if their id is null or their vector is null,
    zero, or has a null or non-finite component. Shorter vectors are zero-padded. Rows are
    deduplicated, and other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        k: int,
        vector: str = "embedding",
        vec_id: str = "vec_id",
        num_tables: int = 8,
        seed: int = 0,
        tile_rows: int = TILE_ROWS,
    ):
        if min(k, num_tables, tile_rows) < 1:
            raise ValueError("k, tables and tile_rows must be positive")
        self._k, self._tile_rows = k, tile_rows
        self._usable = partial(_usable, vector=vector, vec_id=vec_id)
        # Ties go to smaller ids, so only the first k + 1 copies of a vector can appear in a result.
        duplicate_rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
        candidates = (
            self._usable(vectors)
            .withColumn("copy", duplicate_rank)
            .filter(F.col("copy") <= k + 1)
        )
        with Workspace() as workspace:
            deduplicated = workspace.store(candidates.select("id", "vector").distinct())
            self._size, dimension = deduplicated.agg(
                F.count("*"), F.max(F.size("vector"))
            ).first()
            # Use about sqrt(size) buckets, or more if the average bucket would exceed a tile.
            bits = max(
                self._size.bit_length() // 2 - 1, (self._size // tile_rows).bit_length()
            )
            self._tables = CrossPolytopeTables(dimension or 1, bits, num_tables, seed)
            self._rows = materialize(
                _with_buckets(deduplicated, self._tables, probes=1)
            )

    def search(
        self, queries: DataFrame, target_recall: float = 0.97, sample_size: int = 256
    ) -> DataFrame:
        """Return neighbours as ``query_id``, 1-based ``rank``, ``vec_id`` and exact ``score``.

        The vector with the query's own id is excluded, and ties go to the smaller id. The probe
        count is tuned to reach ``target_recall`` on at most ``sample_size`` queries. Queries with
        too few results are retried with more probes, so each gets ``k`` neighbours if enough exist.
        """
        with Workspace() as workspace:
            pending = workspace.store(self._usable(queries).distinct())
            probes = self._probes_for(pending, target_recall, sample_size)
            results = []
            while True:
                neighbours = self._visit(pending, probes)
                if probes >= 2**self._tables.bits:
                    results.append(neighbours)
                    break
                results.append(neighbours.filter(F.size("nearest") == self._k))
                join_condition = F.col("id") == F.col("query_id")
                pending = workspace.store(
                    pending.join(results[-1], join_condition, "anti")
                )
                if pending.isEmpty():
                    break
                probes *= 4
        ranked = reduce(DataFrame.union, results).select(
            "query_id", F.posexplode("nearest")
        )
        return ranked.select(
            "query_id",
            (F.col("pos") + 1).alias("rank"),
            F.col("col.id").alias("vec_id"),
            (0.0 - F.col("col.minus_score")).alias("score"),
        )

    def _probes_for(
        self, queries: DataFrame, target_recall: float, sample_size: int
    ) -> int:
        """Return a probe count that reaches ``target_recall`` on a sample of the queries."""
        sample = queries.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()
        if not len(sample):
            return 1
        exact = self._rows.mapInArrow(
            partial(_search_batches, sample, self._k, self._tile_rows), _NEAREST_SCHEMA
        )
        exact = exact.withColumn("part", F.spark_partition_id() % _MERGE_PARTITIONS)
        nearest = self._merge(exact).select(
            "query_id", F.explode("nearest.id").alias("id")
        )
        # Collects at most ``sample_size * k`` rows.
        ground_truth = (
            self._rows.join(F.broadcast(nearest), "id")
            .select("query_id", "buckets")
            .collect()
        )
        matrix = _to_matrix(sample["vector"], self._tables.dimension)
        probes = 1
        while probes < 2**self._tables.bits:
            probed_buckets = (
                self._tables.buckets(matrix, probes).reshape(len(sample), -1).tolist()
            )
            buckets_by_query = dict(
                zip(sample["id"].to_pylist(), map(set, probed_buckets), strict=True)
            )
            hits = sum(
                not buckets_by_query[query_id].isdisjoint(buckets)
                for query_id, buckets in ground_truth
            )
            if hits >= target_recall * len(ground_truth):
                break
            probes = ceil(probes * 1.2)
        return probes

    def _visit(self, queries: DataFrame, probes: int) -> DataFrame:
        """Return each query's ``nearest`` neighbours within its probed buckets."""
        with Workspace() as workspace:
            bucketed_queries = workspace.store(
                _with_buckets(queries, self._tables, probes)
            )
            bucketed_queries, bucketed_vectors = (
                df.select("id", "vector", F.explode("buckets").alias("bucket"))
                for df in (bucketed_queries, self._rows)
            )
            num_parts = F.ceil(F.count("*") / self._tile_rows)
            query_parts = bucketed_queries.groupBy("bucket").agg(
                num_parts.alias("query_part")
            )
            vector_parts = bucketed_vectors.groupBy("bucket").agg(
                num_parts.alias("vector_part")
            )
            part_counts = broadcast_if_small(
                workspace.store(query_parts.join(vector_parts, "bucket"))
            )

            def assign_tiles(
                df: DataFrame, salt_col: str, replicate_col: str
            ) -> DataFrame:
                return (
                    df.join(part_counts, "bucket")
                    .withColumn(salt_col, F.pmod(F.xxhash64("id"), F.col(salt_col)))
                    .withColumn(
                        replicate_col,
                        F.explode(F.sequence(F.lit(0), F.col(replicate_col) - 1)),
                    )
                )

            tile_keys = ["bucket", "query_part", "vector_part"]
            scored = (
                assign_tiles(bucketed_queries, "query_part", "vector_part")
                .groupBy(*tile_keys)
                .cogroup(
                    assign_tiles(bucketed_vectors, "vector_part", "query_part").groupBy(
                        *tile_keys
                    )
                )
                .applyInArrow(partial(_score_tile, self._k), _NEAREST_SCHEMA)
            )
            return materialize(self._merge(scored))

    def _merge(self, partial_results: DataFrame) -> DataFrame:
        # A vector appears at most once per table, so this many entries contain ``k`` distinct ones.
        max_candidates = self._k * self._tables.tables
        candidates = F.slice(
            F.sort_array(F.flatten(F.collect_list("nearest"))), 1, max_candidates
        )
        nearest = F.slice(F.array_distinct(candidates), 1, self._k).alias("nearest")
        by_part = partial_results.groupBy("query_id", "part").agg(nearest)
        return by_part.groupBy("query_id").agg(nearest)


def _usable(rows: DataFrame, vector: str, vec_id: str) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    is_float32 = rows.select(vector).dtypes[0][1] == "array<float>"
    typed_vector = F.col(vector) if is_float32 else F.col(vector).cast("array<double>")
    return rows.select(
        F.col(vec_id).cast("bigint").alias("id"), typed_vector.alias("vector")
    ).filter(
        F.isnotnull("id")
        & F.forall("vector", is_finite)
        & F.exists("vector", lambda component: component != 0)
    )


def _with_buckets(
    rows: DataFrame, tables: CrossPolytopeTables, probes: int
) -> DataFrame:
    def compute_buckets(vectors: pa.Array) -> list[pa.Array]:
        buckets = tables.buckets(_to_matrix(vectors, tables.dimension), probes)
        return [to_list_array(buckets.ravel(), np.full(len(vectors), buckets[0].size))]

    slice_size = max(
        DEFAULT_SLICE_SIZE // (4 + probes * tables.tables // tables.dimension), 1
    )
    return with_arrow_columns(
        rows,
        compute_buckets,
        [F.col("vector")],
        "buckets array<bigint>",
        slice_size=slice_size,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncated or zero-padded to ``dimension`` columns."""
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(max(dimension, lengths.max(initial=0))) < lengths[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix[:, :dimension]


def _search_batches(
    queries: pa.Table, k: int, tile_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), tile_rows):
            yield from _find_k_nearest(
                queries, batch.slice(start, tile_rows), k, part=0
            ).to_batches()


def _score_tile(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    part = vectors["vector_part"][0].as_py() % _MERGE_PARTITIONS if len(vectors) else 0
    return _find_k_nearest(queries, vectors, k, part)


def _find_k_nearest(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int, part: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours among ``vectors``.

    Floating-point rounding in a matrix product varies between tiles, so the product is only used to
    shortlist candidates. Their scores are then recomputed with a fixed summation order.
    """
    dimension = pc.max(pc.list_value_length(vectors["vector"])).as_py() or 1
    query_matrix, vector_matrix = (
        _to_matrix(table["vector"], dimension) for table in (queries, vectors)
    )
    ids = vectors["id"].to_numpy()
    is_not_self = queries["id"].to_numpy()[:, None] != ids
    approx_scores = np.where(is_not_self, query_matrix @ vector_matrix.T, -np.inf)
    cutoff = np.partition(approx_scores, -k, axis=1)[:, -k] if len(ids) > k else -np.inf
    tolerance = (
        np.abs(query_matrix).sum(axis=1)
        * np.abs(vector_matrix).max(initial=0)
        * dimension
        * 2**-50
    )
    rows, columns = np.nonzero(
        is_not_self & (approx_scores >= (cutoff - tolerance)[:, None])
    )
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(
        query_matrix.T.copy(), vector_matrix.T.copy(), strict=True
    ):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((ids[columns], -scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    entries = pa.StructArray.from_arrays(
        [-scores[top_k], ids[columns[top_k]]], ["minus_score", "id"]
    )
    nearest = to_list_array(entries, np.bincount(rows[top_k], minlength=len(queries)))
    parts = np.full(len(queries), part, np.int64)
    return pa.table({"query_id": queries["id"], "part": parts, "nearest": nearest})
