"""Mix data sources according to target weights, with exact word counts.

Each document gets a hash-based sort key, and each source is read in key order for as many epochs as
its budget allows. The key space is range-partitioned. Each range is sorted and summed independently
and offset by the total size of the preceding ranges, so no task has to sort an entire source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    pack_columns,
    unpack_columns,
    word_count,
)
from tillroll.operators.ranking import with_running_total
from tillroll.storage.scratch import materialize

# Each source is partitioned into 4,096 key ranges.
_RANGE_BITS = 12

Weighting = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns."""


def weights_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Weight sources by name. None matches the null source, and unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to sources sorted in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_total(
            sources, [F.isnull("source"), "source"], "source_size"
        )
        index = ((F.col("position") - 1) % len(weights)).cast("int")
        return ranked.select(
            *sources.columns, F.array(*map(F.lit, weights))[index].alias("weight")
        )

    return add_weights


@dataclass(frozen=True)
class MixRecipe:
    """Configuration for a mix of ``scale`` times the corpus, capped at ``max_epochs`` per source.

    A capped source's shortfall is redistributed to the others by weight. If every source is capped,
    the mix is smaller than requested. Sources with a non-positive weight are excluded.
    """

    weighting: Weighting
    scale: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0


def with_allocations(
    documents: DataFrame,
    recipe: MixRecipe,
    size: Column,
    source_col: str = "source",
    identity: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each document's allocation in the mix, in the units of ``size``.

    The new columns are ``size``, the source's ``source_size`` and ``target``, the document's
    ``offset`` within one epoch of its source, and ``taken``, its allocation across all epochs. Per
    source, ``taken`` sums to the rounded target, and at most one document is truncated.

    Ordering depends only on the seed and the ``identity`` columns. Null is treated as a separate
    source, a null size counts as 0, and duplicate rows are treated as consecutive documents.
    """
    sort_key = F.xxhash64(F.lit(recipe.seed), *identity)
    keyed = pack_columns(
        documents,
        # Wrap the source in a struct to make the join key null-safe.
        group=F.struct(F.col(source_col).alias("source")),
        range=F.shiftright(sort_key, 64 - _RANGE_BITS),
        key=sort_key,
        size=F.zeroifnull(size).cast("bigint"),
    )
    range_sizes = materialize(
        keyed.groupBy("group", "range").agg(F.sum("size").alias("size"))
    )
    range_starts = (
        range_sizes.withColumn("range_start", _preceding_size_sum(["group"], ["range"]))
        .join(_compute_source_targets(range_sizes, recipe), "group")
        .drop("size")
    )
    budget = F.round("target").cast("bigint")
    remainder = F.try_mod(budget, F.col("source_size"))
    full_epochs = F.round(F.try_divide(budget - remainder, "source_size")).cast(
        "bigint"
    )
    partial_epoch_allocation = F.least(
        F.greatest(remainder - F.col("offset"), F.lit(0)), "size"
    )
    allocations = (
        keyed.withColumn(
            "offset", _preceding_size_sum(["group", "range"], ["key", "size"])
        )
        .join(range_starts, ["group", "range"])
        .withColumn("offset", F.col("range_start") + F.col("offset"))
        .withColumn(
            "taken",
            F.zeroifnull(full_epochs) * F.col("size") + partial_epoch_allocation,
        )
    )
    return unpack_columns(
        allocations, "size", "source_size", "target", "offset", "taken"
    )


def mix_documents(
    documents: DataFrame,
    recipe: MixRecipe,
    text_col: str = "text",
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Build the mix by word count, emitting each document once per epoch that includes it.

    The document that exhausts a source's budget is truncated after its last allocated word.
    Documents with no words are dropped.
    """
    allocations = with_allocations(
        pack_columns(
            documents, source=F.col(source_col), identity=F.xxhash64(id_col, text_col)
        ),
        recipe,
        size=word_count(F.col("row")[text_col]),
        identity=["identity"],
    )
    epoch_starts = F.sequence(F.lit(0), F.col("taken") - 1, F.col("size"))
    remaining_words = F.col("taken") - F.col("epoch_start")
    full_text = F.col("row")[text_col]
    spaced_words = F.regexp_extract_all(
        full_text, F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.concat_ws(
        "", F.slice(spaced_words, 1, remaining_words.cast("int"))
    )
    output_text = F.when(remaining_words < F.col("size"), truncated_text).otherwise(
        full_text
    )
    return unpack_columns(
        allocations.withColumn(
            "epoch_start", F.explode(F.when(F.col("taken") > 0, epoch_starts))
        ).withColumn("row", F.col("row").withField(text_col, output_text))
    )


def _preceding_size_sum(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - F.col("size")


def _compute_source_targets(range_sizes: DataFrame, recipe: MixRecipe) -> DataFrame:
    """Compute source sizes and targets, raising size per unit weight until no more hit the cap."""
    source_sizes = range_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    sources = materialize(recipe.weighting(source_sizes.select("*", "group.source")))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(recipe.max_epochs)
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_size_per_weight = (
            recipe.scale * total_size - recipe.max_epochs * capped_size
        ) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    return sources.select(
        "group", "source_size", F.least(weight * size_per_weight, cap).alias("target")
    )
