"""Deduplication of the point-of-sale feed to one row per sale line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import bit_mask
from tillroll.operators.joins import fits_broadcast
from tillroll.storage.scratch import Workspace


def first_deliveries(feed: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Deduplicate on ``line_id``, keeping the earliest ``received_at`` and counting ``deliveries``.

    Duplicates are rare, so a first pass scans only the ids to find them. If the duplicate ids are
    small enough to broadcast, only their rows are shuffled. Otherwise the whole feed is shuffled
    once. The duplicate ids are stored in ``workspace``.
    """
    duplicate_ids = (workspace or Workspace()).store(_build_duplicate_id_bitmaps(feed))
    if not fits_broadcast(duplicate_ids):
        return earliest_per_line(feed)
    in_bitmap = F.expr(
        "shiftright(line_id, 6) = id_block AND getbit(id_mask, line_id & 63) = 1"
    )
    unique = feed.join(F.broadcast(duplicate_ids), in_bitmap, "left_anti")
    duplicates = feed.join(F.broadcast(duplicate_ids), in_bitmap, "left_semi")
    return earliest_per_line(duplicates).unionByName(
        unique.withColumn("deliveries", F.lit(1))
    )


def earliest_per_line(feed: DataFrame) -> DataFrame:
    """Deduplicate like ``first_deliveries``, in one lazy aggregation that shuffles all columns.

    Map-side partial aggregation prevents a heavily duplicated line from causing skew.
    """
    payload = F.struct(*(name for name in feed.columns if name != "line_id"))
    return (
        feed.groupBy("line_id")
        .agg(
            F.min_by(payload, "received_at").alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select("line_id", "first.*", "deliveries")
    )


def _build_duplicate_id_bitmaps(feed: DataFrame) -> DataFrame:
    """Build an ``id_mask`` bitmap of the duplicates in each ``id_block`` of 64 consecutive ids.

    Lines arrive roughly in id order, so this shuffles about one row in 64.
    """
    id_bit = bit_mask(F.col("line_id"))
    seen = F.bit_or(id_bit)
    seen_twice = seen.bitwiseXOR(F.bit_xor(id_bit))
    # Parity cannot distinguish three deliveries from one. If the bit counts do not match the row
    # count, flag every id in the block. False positives add a little work but change no result.
    counts_match = F.count("*") == F.bit_count(seen) + F.bit_count(seen_twice)
    return (
        feed.groupBy(F.shiftright("line_id", 6).alias("id_block"))
        .agg(F.when(counts_match, seen_twice).otherwise(seen).alias("id_mask"))
        .filter(F.col("id_mask") != 0)
    )
