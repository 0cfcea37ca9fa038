"""Language identification: predict the language whose character model has the lowest cross-entropy.

There is always a best model, even for a language absent from the training data, so a text is
rejected if its cross-entropy exceeds a threshold. The threshold is calibrated per language on
held-out labelled texts: the correct model gives the in-language cross-entropy, and the runner-up
approximates that of an unknown language. The threshold is the midpoint of the two medians, raised
if necessary to keep the language's false rejection rate within a configured limit.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.batches import lengths_to_offsets, with_arrow_columns
from tillroll.llm.columns import pack_columns, unpack_columns
from tillroll.llm.kneser_ney import (
    UNKNOWN_BITS,
    CharacterModel,
    count_ngrams,
    estimate_models,
    extract_ngrams,
)
from tillroll.storage.scratch import Workspace

UNDETERMINED = "und"
# One in this many labelled texts is held out for calibration. The final models train on all texts.
_CALIBRATION_FOLDS = 16
# A text with a language's typical cross-entropy gets 99:1 odds of being in that language.
_TYPICAL_LOG_ODDS = log(99)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, runner_up_entropy double,"
    " rejected boolean"
)


class Calibration(NamedTuple):
    """A language's typical cross-entropy and rejection threshold, in bits per character."""

    typical: float = 0.0
    limit: float = UNKNOWN_BITS


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, with calibrations for the languages that had enough data."""

    models: Mapping[str, CharacterModel]
    calibrations: Mapping[str, Calibration] = field(default_factory=dict)

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        """Compute the ``with_language`` output columns for a batch of texts."""
        languages = sorted(self.models)
        order = max((model.order for model in self.models.values()), default=1)
        ngrams = extract_ngrams(texts, order)
        is_undetermined = (ngrams.lengths == 0) | (not languages)
        lengths = ngrams.lengths[~is_undetermined]
        starts = lengths_to_offsets(ngrams.lengths)[:-1][~is_undetermined]
        # Two padding columns supply a best and a runner-up value when there are too few models.
        entropies = np.full((len(texts), len(languages) + 2), np.inf)
        entropies[is_undetermined, len(languages)] = UNKNOWN_BITS
        for i, language in enumerate(languages):
            bits = self.models[language].bits(ngrams.distinct).take(ngrams.sequence)
            entropies[~is_undetermined, i] = np.add.reduceat(bits, starts) / lengths

        best_indices = entropies.argmin(axis=1)
        best_entropy, runner_up_entropy = np.sort(entropies, axis=1).T[:2]
        calibrations = [
            self.calibrations.get(language, Calibration()) for language in languages
        ]
        typical, threshold = np.array([*calibrations, Calibration()])[best_indices].T
        # Overlapping n-grams are not independent, so divide the sample size by ``order``.
        effective_lengths = np.maximum(ngrams.lengths / order, 1)[:, None]
        posterior = 1 / np.exp2(
            (best_entropy[:, None] - entropies) * effective_lengths
        ).sum(axis=1)
        log_odds = (
            _TYPICAL_LOG_ODDS * (threshold - best_entropy) / (threshold - typical)
        )
        known_language_prob = (1 + np.tanh(log_odds / 2)) / 2
        return [
            pa.array([*languages, UNDETERMINED]).take(best_indices),
            pa.array(np.where(is_undetermined, 0.0, posterior * known_language_prob)),
            pa.array(best_entropy, mask=is_undetermined),
            pa.array(runner_up_entropy, mask=np.isinf(runner_up_entropy)),
            pa.array(is_undetermined | (best_entropy > threshold)),
        ]


def train_identifier(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    order: int = 4,
    max_entries: int = 2_000_000,
    max_false_rejection_rate: float = 0.001,
) -> LanguageIdentifier:
    """Train a language identifier on the full text of every labelled row, including duplicates.

    ``max_entries`` caps the number of n-grams the models retain, and therefore the data sent to
    tasks (at most 32 bytes per n-gram). The temporary calibration models have the same cap and are
    released before the final models are built. A language with no calibration texts rejects a text
    only for out-of-vocabulary letters. With no labelled data, no text is ever identified.
    """
    is_held_out = F.pmod(F.xxhash64(text_col), F.lit(_CALIBRATION_FOLDS)) == 0
    labelled = documents.select(
        F.col(lang_col).alias("lang"),
        F.col(text_col).alias("text"),
        is_held_out.alias("is_set_aside"),
    ).dropna()

    def fit_models(counts: DataFrame) -> dict[str, CharacterModel]:
        totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        models = estimate_models(totals, ["lang"], order, max_entries)
        return {language: model for (language,), model in models.items()}

    def fit_calibrations(counts: DataFrame) -> dict[str, Calibration]:
        identifier = LanguageIdentifier(
            fit_models(counts.filter(~F.col("is_set_aside")))
        )
        predictions = with_language(
            labelled.filter("is_set_aside"), identifier, drop=["text"]
        )
        return _calibrate(predictions, max_false_rejection_rate)

    with Workspace() as workspace:
        counts = workspace.store(
            count_ngrams(labelled, ["lang", "is_set_aside"], order)
        )
        calibrations = fit_calibrations(counts)
        return LanguageIdentifier(fit_models(counts), calibrations)


def with_language(
    documents: DataFrame,
    identifier: LanguageIdentifier,
    text_col: str = "text",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add language predictions based only on the text, and drop the columns in ``drop``.

    - ``lang_pred``: the best-matching known language, even if the text is rejected.
    - ``score``: confidence, from 0 to 1, that the language is known and the prediction is correct.
    - ``cross_entropy`` and ``runner_up_entropy``: the two lowest values, in bits per character.
    - ``rejected``: whether the cross-entropy exceeds the language's rejection threshold.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Ties are
    broken alphabetically by language.
    """
    return with_arrow_columns(
        documents, identifier.predict, [F.col(text_col)], _PREDICTION_SCHEMA, drop
    )


def drop_unidentified(
    documents: DataFrame, identifier: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Filter out documents rejected by ``with_language``, leaving the input columns unchanged."""
    predictions = with_language(pack_columns(documents), identifier, f"row.{text_col}")
    return unpack_columns(predictions.filter(~F.col("rejected")))


def _calibrate(
    predictions: DataFrame, max_false_rejection_rate: float
) -> dict[str, Calibration]:
    # Round up to 0.01 bits so that exact quantiles need only a small frequency table.
    step = 0.01
    known_entropy = F.ceil(F.col("cross_entropy") / step) * step
    unknown_entropy = (
        F.ceil(F.coalesce("runner_up_entropy", F.lit(UNKNOWN_BITS)) / step) * step
    )
    midpoint = (F.median(known_entropy) + F.median(unknown_entropy)) / 2
    threshold = F.greatest(
        midpoint, F.percentile(known_entropy, 1 - max_false_rejection_rate) + step
    )
    correct = predictions.filter(
        (F.col("lang_pred") == F.col("lang")) & F.isnotnull("cross_entropy")
    )
    rows = correct.groupBy("lang").agg(F.median(known_entropy), threshold).collect()
    return {language: Calibration(*entropies) for language, *entropies in rows}
