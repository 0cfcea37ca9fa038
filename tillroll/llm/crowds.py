"""Exact match counts for dense near-duplicate clusters, without materializing every pair.

Each set is encoded as its *edits*: the shingles in which it differs from the cluster centre. Its
*slack* is its margin below the number of edits that the threshold allows. Two sets match if the sum
of their slacks, plus a credit for their common edits, is non-negative.

Sets with non-negative slack (the *core*) therefore all match each other and are counted with a
single sum. The remaining sets (the *fringe*) are compared with the whole cluster by tiled matrix
multiplication. This costs O(fringe size * cluster size), but no step holds more than two tiles.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_where
from tillroll.operators.joins import with_group_aggregates
from tillroll.storage.scratch import materialize

# Approximate limits on the number of sets and edits per tile.
TILE_SETS = 1024
_EDITS_PER_TILE = 2**19
# Maximum number of distinct edits per matrix multiplication.
_MATRIX_CHUNK_COLUMNS = 2048


def count_similar_documents(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return partial counts (``partners``) per ``set`` of the documents in its matching sets.

    Each input ``set`` has a ``class``, a ``documents`` count, a ``size``, the ``shared`` shingles
    that may also occur in other sets, and the shingles of its class's ``centre``.
    """
    num, denom = threshold.as_integer_ratio()
    edits = F.concat(
        F.array_except("shared", "centre"), F.array_except("centre", "shared")
    )
    distance = F.col("size") - F.size("shared") + F.size("edits")
    slack = (F.col("size") * (denom - num) - distance * (denom + num)).alias("slack")
    sets = sets.withColumn("edits", edits).select(
        "class", "set", "documents", "edits", slack
    )
    in_core = F.col("slack") >= 0
    sets = with_group_aggregates(
        materialize(sets),
        ["class"],
        sum_where(in_core, "documents").alias("core_documents"),
        _tile_count(in_core).alias("core_tiles"),
        _tile_count(~in_core).alias("fringe_tiles"),
        spread_by="set",
    )

    def count_matches(tile_pair: pa.Table) -> pa.Table:
        return _count_tile_matches(2 * (denom + num), tile_pair)

    tile_pairs = _explode_tile_pairs(sets, in_core).groupBy("class", "low", "high")
    other_core_docs = (F.col("core_documents") - F.col("documents")).alias("partners")
    core_counts = sets.filter(in_core).select("set", other_core_docs)
    return core_counts.union(
        tile_pairs.applyInArrow(count_matches, "set bigint, partners bigint")
    )


def _tile_count(is_member: Column) -> Column:
    tile_fraction = F.greatest(F.lit(1 / TILE_SETS), F.size("edits") / _EDITS_PER_TILE)
    return F.ceil(sum_where(is_member, tile_fraction))


def _explode_tile_pairs(sets: DataFrame, in_core: Column) -> DataFrame:
    """Replicate each set for every (``low``, ``high``) tile pair that includes its ``tile``."""
    n_fringe = F.col("fringe_tiles")
    n_core = F.col("core_tiles")
    set_hash = F.xxhash64("set", "class")
    tile = F.when(in_core, n_fringe + F.pmod(set_hash, n_core)).otherwise(
        F.pmod(set_hash, n_fringe)
    )
    other_tiles = F.sequence(
        F.lit(0), F.when(in_core, n_fringe).otherwise(n_fringe + n_core) - 1
    )
    return (
        sets.filter(n_fringe > 0)
        .select("*", tile.alias("tile"), F.explode(other_tiles).alias("met"))
        .withColumns({"low": F.least("tile", "met"), "high": F.greatest("tile", "met")})
        .select("class", "low", "high", "tile", "set", "documents", "slack", "edits")
    )


def _count_tile_matches(edit_credit: int, tile_pair: pa.Table) -> pa.Table:
    """Count each set's matching documents in the other tile. A tile may be paired with itself."""
    low, high = (
        tile_pair.filter(pc.equal(tile_pair["tile"], tile_pair[side]))
        for side in ("low", "high")
    )
    slack = np.add.outer(low["slack"].to_numpy(), high["slack"].to_numpy())
    matches = slack + edit_credit * _count_common_edits(low, high) >= 0
    matches &= np.not_equal.outer(low["set"].to_numpy(), high["set"].to_numpy())
    counts = [{"set": low["set"], "partners": matches @ high["documents"].to_numpy()}]
    if tile_pair["low"][0] != tile_pair["high"][0]:
        counts.append(
            {"set": high["set"], "partners": low["documents"].to_numpy() @ matches}
        )
    return pa.concat_tables(map(pa.table, counts))


def _count_common_edits(low: pa.Table, high: pa.Table) -> np.ndarray:
    """Return the matrix of common edit counts between the sets of two tiles."""
    edit_lists = [tile["edits"].combine_chunks() for tile in (low, high)]
    common_edits = pa.array(
        np.intersect1d(*(edits.flatten().to_numpy() for edits in edit_lists))
    )
    rows = [
        np.repeat(np.arange(len(edits)), edits.value_lengths()) for edits in edit_lists
    ]
    columns = [
        pc.index_in(edits.flatten(), common_edits).fill_null(-1).to_numpy()
        for edits in edit_lists
    ]

    def build_indicator_matrix(side: int, start: int) -> np.ndarray:
        matrix = np.zeros(
            (
                len(edit_lists[side]),
                min(_MATRIX_CHUNK_COLUMNS, len(common_edits) - start),
            ),
            np.float32,
        )
        in_chunk = (columns[side] >= start) & (
            columns[side] < start + _MATRIX_CHUNK_COLUMNS
        )
        matrix[rows[side][in_chunk], columns[side][in_chunk] - start] = 1
        return matrix

    counts = np.zeros((len(low), len(high)), np.int64)
    for start in range(0, len(common_edits), _MATRIX_CHUNK_COLUMNS):
        counts += (
            build_indicator_matrix(0, start) @ build_indicator_matrix(1, start).T
        ).astype(np.int64)
    return counts
