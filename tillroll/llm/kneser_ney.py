"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998).

Spark counts the n-grams in the training text and computes their weights. A trained model is stored
as sorted hash arrays, which tasks query with batches of n-grams using binary search.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import bit_mask
from tillroll.llm.batches import (
    HASH_MULTIPLIER,
    to_code_points,
    lengths_to_offsets,
    iter_slices,
    to_python_strings,
)
from tillroll.operators.joins import broadcast_if_small
from tillroll.storage.scratch import Workspace

# Cost in bits of an unknown character: Unicode has about 2**17 letters.
UNKNOWN_BITS = 17.0
_WORD_SEPARATOR = ord(" ")
# Small samples give discounts of 0 or 1, leaving no probability mass for unseen or rare n-grams.
_DISCOUNT_RANGE = (0.1, 0.9)


class Ngrams(NamedTuple):
    """N-grams for a batch of texts: one ending at each letter and one after each word."""

    distinct: np.ndarray
    """One row of code points per distinct n-gram."""
    sequence: np.ndarray
    """The n-grams of all texts in order, as row indices into ``distinct``."""
    lengths: np.ndarray
    """Number of n-grams per text, or zero for a text without letters."""


class CharacterModel:
    """An n-gram model of a character's probability given the preceding characters."""

    def __init__(self, ngrams: Sequence[str], weights: np.ndarray):
        """Index n-grams of all orders, each weighted by discounted count over context count."""
        self.order = max(map(len, ngrams))
        self._weights = _sum_by_hash(_hash_strings(ngrams), weights)
        self._claimed = _sum_by_hash(
            _hash_strings([ngram[:-1] for ngram in ngrams]), weights
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each row's last code point given its context."""
        probability = np.full(len(ngrams), 2**-UNKNOWN_BITS)
        for start in reversed(range(ngrams.shape[1])):
            backoff_weight = 1 - _lookup_or_zero(
                *self._claimed, _hash_rows(ngrams[:, start:-1])
            )
            discounted_prob = _lookup_or_zero(
                *self._weights, _hash_rows(ngrams[:, start:])
            )
            probability = discounted_prob + backoff_weight * probability
        return -np.log2(probability)


def extract_ngrams(texts: pa.Array, order: int) -> Ngrams:
    """Extract lowercase n-grams from whole texts, collapsing word separators to a single space."""
    code_points, offsets = to_code_points(
        [f"{text} " for text in to_python_strings(texts)]
    )
    char_map = np.full(code_points.max() + 1, _WORD_SEPARATOR, np.uint32)
    is_letter = np.zeros(len(char_map), bool)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        is_letter[code_point] = chr(code_point).isalpha()
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = ord(chr(code_point).lower()[0])
    symbols = char_map.take(code_points)
    in_word = symbols != _WORD_SEPARATOR
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), offsets[:-1])
    keep_mask = (in_word | np.roll(in_word, 1)) & np.repeat(
        has_letter, np.diff(offsets)
    )
    lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)

    # Left-pad each text with separators so that its first n-grams do not overlap the previous text.
    padded = np.insert(
        symbols[keep_mask],
        np.repeat(lengths_to_offsets(lengths)[:-1], order),
        _WORD_SEPARATOR,
    )
    windows = sliding_window_view(padded, order)
    starts = np.arange(lengths.sum()) + np.repeat(
        np.arange(len(lengths)) * order + 1, lengths
    )
    sequence, hashes = pd.factorize(_hash_rows(windows)[starts], size_hint=2**16)
    distinct_starts = np.empty(len(hashes), np.int64)
    distinct_starts[sequence] = starts
    return Ngrams(windows[distinct_starts], sequence, lengths)


def count_ngrams(texts: DataFrame, by: Sequence[str], order: int) -> DataFrame:
    """Count occurrences (``n``) of each ``gram`` in ``text`` per group, skipping null keys."""
    schema = texts.select(*by).schema.add("gram", "string").add("n", "long")
    counts = texts.select(*by, "text").mapInArrow(
        partial(_count_batches, list(by), order), schema
    )
    return counts.groupBy(*by, "gram").agg(F.sum("n").alias("n"))


def estimate_models(
    counts: DataFrame, by: Sequence[str], order: int, max_entries: int
) -> dict[tuple, CharacterModel]:
    """Fit one model per ``count_ngrams`` group, with at most ``max_entries`` n-grams in total.

    Nothing is pruned if all n-grams fit. Otherwise, models and orders with few n-grams keep them
    all, and the rest split the remaining budget equally. Their rarest n-grams are pruned and that
    probability mass backs off to the next lower order. Retained n-grams keep their exact weights.
    """
    group_cols = [*by, "order"]
    with Workspace() as workspace:
        ngrams = workspace.store(_with_lower_orders(counts, by, order))
        # Counts are rounded down to their four leading bits, which leaves a few hundred values.
        bin_width = bit_mask(F.greatest(F.length(F.bin("n")) - 4, F.lit(0)))
        rounded = (F.col("n") - F.col("n") % bin_width).alias("n")
        histogram = workspace.store(
            ngrams.groupBy(*group_cols, rounded).agg(F.count("*").alias("grams"))
        )
        quota = _find_max_quota(histogram, group_cols, max_entries)
        params = broadcast_if_small(
            _compute_discounts_and_cutoffs(histogram, group_cols, quota)
        )
        context_window = Window.partitionBy(*by, F.left("gram", F.col("order") - 1))
        weight = (F.col("n") - F.col("discount")) / F.col("context_n")
        weights = (
            ngrams.withColumn("context_n", F.sum("n").over(context_window))
            .join(params, group_cols)
            .where(F.col("n") >= F.col("least_n"))
            .select(*by, "gram", weight.alias("weight"))
            .toArrow()
            .sort_by("gram")
        )
    return {
        key: CharacterModel(group["gram"].tolist(), group["weight"].to_numpy())
        for key, group in weights.to_pandas().groupby(list(by))
    }


def _count_batches(
    by: list[str], order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select(by)
        for row_indices in keys.to_pandas().groupby(by).indices.values():
            texts = batch["text"].take(row_indices)
            for text_slice in iter_slices(texts):
                extracted = extract_ngrams(texts[text_slice], order)
                ngrams = pa.array(
                    np.ascontiguousarray(extracted.distinct).view(f"<U{order}").ravel()
                )
                counts = keys.take(np.full(len(ngrams), row_indices[0])).append_column(
                    "gram", ngrams
                )
                yield counts.append_column(
                    "n", pa.array(np.bincount(extracted.sequence))
                )


def _with_lower_orders(counts: DataFrame, by: Sequence[str], order: int) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (distinct preceding characters)."""
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(2, order + 1))
    )
    continuation_counts = (
        counts.select(*by, F.explode(suffixes.cast("array<string>")).alias("ending"))
        .distinct()
        .groupBy(*by, F.substr("ending", F.lit(2)).alias("gram"))
        .agg(F.count("*").alias("n"))
    )
    return counts.unionByName(continuation_counts).withColumn("order", F.length("gram"))


def _cumulative_ngram_count(group_cols: Sequence[str]) -> Column:
    """Count the n-grams at least as frequent as each histogram row, per model and order."""
    return F.sum("grams").over(Window.partitionBy(*group_cols).orderBy(F.desc("n")))


def _find_max_quota(
    histogram: DataFrame, group_cols: Sequence[str], max_entries: int
) -> int:
    """Return the largest n-gram quota per model and order whose total fits in ``max_entries``."""
    increments_df = (
        histogram.withColumn("quota", _cumulative_ngram_count(group_cols))
        .groupBy("quota")
        .sum("grams")
    )
    increments = dict(sorted(increments_df.collect()))
    totals = zip(increments, accumulate(increments.values()))
    return max((quota for quota, total in totals if total <= max_entries), default=0)


def _compute_discounts_and_cutoffs(
    histogram: DataFrame, group_cols: Sequence[str], quota: int
) -> DataFrame:
    """Return, per model and order, the ``discount`` and the ``least_n`` cutoff for ``quota``."""
    n1, n2 = (
        F.sum(F.when(F.col("n") == n, F.col("grams")).otherwise(0)) for n in (1, 2)
    )
    min_discount, max_discount = map(F.lit, _DISCOUNT_RANGE)
    discount = F.least(
        F.greatest(F.try_divide(n1, n1 + 2 * n2), min_discount), max_discount
    )
    return (
        histogram.withColumn(
            "fitting_n",
            F.when(_cumulative_ngram_count(group_cols) <= quota, F.col("n")),
        )
        .groupBy(*group_cols)
        .agg(discount.alias("discount"), F.min("fitting_n").alias("least_n"))
    )


def _hash_rows(code_points: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(code_points), np.uint64)
    for column in code_points.T:
        hashes += column
        hashes *= HASH_MULTIPLIER
    return hashes


def _hash_strings(ngrams: Sequence[str]) -> np.ndarray:
    """Hash variable-length strings with ``_hash_rows``; leading zeros do not change a hash."""
    width = max(map(len, ngrams))
    code_points, _ = to_code_points([ngram.rjust(width, "\0") for ngram in ngrams])
    return _hash_rows(code_points.reshape(len(ngrams), width))


def _sum_by_hash(
    hashes: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys, key_indices = np.unique(hashes, return_inverse=True)
    return keys, np.bincount(key_indices, values)


def _lookup_or_zero(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0.0)
