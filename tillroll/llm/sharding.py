"""Size-bounded sharding by extendible hashing (Fagin et al., 1979).

A shard holds the rows that share a hash prefix. All rows start in one bucket, and only a bucket
above the size limit splits on the next bit. As a corpus grows, rows therefore never move between
existing shards: a shard is either kept or split.

The directory maps a hash prefix to its shard. If a few large rows need many more bits than the
rest, it adds a level for those entries alone instead of doubling repeatedly.

Rows with the same id and text have the same hash. If they exceed the limit they are numbered, and
the bits of that number, least significant first, extend the hash.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import integer_divide
from tillroll.llm.columns import pack_columns, unpack_columns
from tillroll.operators.joins import broadcast_if_small, with_group_aggregates
from tillroll.storage.scratch import Workspace, materialize

_HASH_BITS = 62
# Extra bits beyond what an even split would need, so that a second level is rarely required.
_SPARE_BITS = 2


def with_shards(
    documents: DataFrame, max_bytes: int, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """Add ``n_bytes`` (the text's UTF-8 size), ``shard``, ``shard_depth`` and ``shard_bytes``.

    A shard is named ``s`` plus its hash prefix and holds at most ``max_bytes`` of text, except that
    a single oversized text gets its own shard. Null text has 0 bytes. Rows with null or duplicate
    ids are distributed by text, and duplicates of both id and text by read order.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    hashed = pack_columns(
        documents,
        hash=F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - _HASH_BITS),
        n_bytes=F.zeroifnull(F.octet_length(text_col)).cast("bigint"),
    )
    assigned = hashed.withColumn("found", F.lit(None))
    has_collisions = False
    for bits, entries in _build_directory_levels(
        hashed.select("hash", "n_bytes"), max_bytes
    ):
        assigned = (
            assigned.withColumn("entry", _hash_prefix(bits))
            .join(broadcast_if_small(entries), "entry", "left")
            .select(*hashed.columns, F.coalesce("found", "bucket").alias("found"))
        )
        has_collisions = (
            has_collisions or not entries.filter("bucket.is_crowded").isEmpty()
        )
    prefix = F.lpad(F.bin("found.prefix"), F.col("found.depth"), "0")
    columns = ["row", "n_bytes", prefix.alias("bits"), "found.bucket_bytes"]
    if has_collisions:
        colliding_rows = assigned.filter("found.is_crowded").select(*hashed.columns)
        other_rows = assigned.filter(~F.col("found.is_crowded")).select(*columns)
        bucketed = other_rows.unionByName(
            _split_hash_collisions(colliding_rows, max_bytes)
        )
    else:
        bucketed = assigned.select(*columns)
    shard_columns = {
        "shard": F.concat(F.lit("s"), "bits"),
        "shard_depth": F.length("bits"),
        "shard_bytes": F.col("bucket_bytes"),
    }
    return unpack_columns(
        bucketed.withColumns(shard_columns), "n_bytes", *shard_columns
    )


def write_shards(
    documents: DataFrame,
    path: str,
    max_bytes: int,
    text_col: str = "text",
    id_col: str = "doc_id",
) -> DataFrame:
    """Write each shard as one Parquet file sorted by id, under ``path/shard=<name>``.

    ``path`` must not exist yet. Returns the written table, with the columns of ``with_shards``.
    """
    sharded = with_shards(documents, max_bytes, text_col, id_col)
    sorted_df = sharded.repartition("shard").sortWithinPartitions("shard", id_col)
    sorted_df.write.partitionBy("shard").parquet(path)
    return documents.sparkSession.read.schema(sharded.schema).parquet(path)


def _hash_prefix(bits: int) -> Column:
    return F.shiftright("hash", _HASH_BITS - bits)


def _build_directory_levels(
    row_sizes: DataFrame, max_bytes: int
) -> Iterator[tuple[int, DataFrame]]:
    """Yield the prefix length in bits and the entries of each directory level."""
    with Workspace() as workspace:
        pending = workspace.store(row_sizes)
        (max_entry_bytes,) = pending.agg(F.sum("n_bytes")).first()
        depth = 0
        while True:
            bits = min(
                depth
                + ((max_entry_bytes or 0) // max_bytes).bit_length()
                + _SPARE_BITS,
                _HASH_BITS,
            )
            entries = materialize(
                _assign_prefix_buckets(pending, depth, bits, max_bytes)
            )
            yield bits, entries
            oversized = entries.filter(F.isnull("bucket"))
            (max_entry_bytes,) = oversized.agg(F.max("entry_bytes")).first()
            if max_entry_bytes is None:
                return
            matches_entry = _hash_prefix(bits) == F.col("entry")
            pending = workspace.store(
                pending.join(broadcast_if_small(oversized), matches_entry, "semi")
            )
            depth = bits


def _assign_prefix_buckets(
    row_sizes: DataFrame, depth: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each used prefix of length ``bits`` to the shallowest ``bucket`` that needs no split."""
    entries = row_sizes.groupBy(_hash_prefix(bits).alias("entry")).agg(
        F.sum("n_bytes").alias("entry_bytes"),
        F.count("*").alias("entry_rows"),
        F.min("hash").alias("lowest"),
        F.max("hash").alias("highest"),
    )
    entry_depths = entries.withColumn(
        "depth", F.explode(F.sequence(F.lit(depth), F.lit(bits)))
    )
    prefix = F.call_function("shiftright", F.col("entry"), bits - F.col("depth"))
    buckets = with_group_aggregates(
        entry_depths.withColumn("prefix", prefix),
        ["depth", "prefix"],
        F.sum("entry_bytes").alias("bucket_bytes"),
        F.sum("entry_rows").alias("bucket_rows"),
        (F.min("lowest") == F.max("highest")).alias("is_indivisible"),
        spread_by="entry",
    )
    is_terminal = (F.col("bucket_bytes") <= max_bytes) | F.col("is_indivisible")
    is_overflowing = (F.col("bucket_bytes") > max_bytes) & (F.col("bucket_rows") > 1)
    bucket_struct = F.struct(
        "depth", "prefix", "bucket_bytes", is_overflowing.alias("is_crowded")
    )
    bucket = F.min(F.when(is_terminal, bucket_struct))
    return buckets.groupBy("entry", "entry_bytes").agg(bucket.alias("bucket"))


def _split_hash_collisions(colliding_rows: DataFrame, max_bytes: int) -> DataFrame:
    """Split rows that share a hash into buckets that fit, adding ``bits`` and ``bucket_bytes``."""
    materialized = materialize(
        colliding_rows.withColumns(
            {"part": F.spark_partition_id(), "id": F.monotonically_increasing_id()}
        )
    )
    capacity = F.greatest(integer_divide(F.lit(max_bytes), F.col("largest")), F.lit(1))

    def fits_at_depth(depth: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1).cast("bigint"), depth)
        return (
            integer_divide(F.col("copies") - 1 - F.col("occurrence") % stride, stride)
            < capacity
        )

    depth = F.filter(F.sequence(F.lit(1), F.length(F.bin("copies"))), fits_at_depth)[0]
    suffix_bits = F.rpad(F.reverse(F.bin("occurrence")), depth, "0")
    bits = F.concat(F.lpad(F.bin("hash"), _HASH_BITS, "0"), suffix_bits).alias("bits")
    with Workspace() as workspace:
        assigned = workspace.store(
            _with_occurrence_index(materialized.drop("row")).select(
                "id", "n_bytes", bits
            )
        )
        bucket_bytes = F.sum("n_bytes").alias("bucket_bytes")
        bucketed = materialize(
            with_group_aggregates(assigned, ["bits"], bucket_bytes, spread_by="id")
        )
    return (
        materialized.select("id", "row")
        .join(broadcast_if_small(bucketed), "id")
        .drop("id")
    )


def _with_occurrence_index(df: DataFrame) -> DataFrame:
    """Add a 0-based ``occurrence`` index, row count (``copies``) and ``largest`` size per hash.

    Rows are numbered within each input partition (``part``) to avoid sending all rows of one hash
    to a single task.
    """
    hash_window = Window.partitionBy("hash")
    partition_stats = (
        df.groupBy("hash", "part")
        .agg(F.count("*").alias("n"), F.max("n_bytes").alias("largest"))
        .withColumns(
            {
                "earlier": F.sum("n").over(hash_window.orderBy("part")) - F.col("n"),
                "copies": F.sum("n").over(hash_window),
                "largest": F.max("largest").over(hash_window),
            }
        )
    )
    local_index = (
        F.row_number().over(Window.partitionBy("hash", "part").orderBy("id")) - 1
    )
    joined = df.withColumn("place", local_index).join(partition_stats, ["hash", "part"])
    return joined.withColumn("occurrence", F.col("earlier") + F.col("place"))
