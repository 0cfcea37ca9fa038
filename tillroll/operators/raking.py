"""Fitting of series levels and date effects to an unbalanced panel.

Given the date effects, each series' level follows from its total. The remaining problem is convex
in the effects, and BFGS solves it even for series that barely overlap, where iterative proportional
fitting stalls. As in MLlib's optimisers, the data stays distributed and only the model parameters
are exchanged with the driver: one per date, so their number is bounded by the date range.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import array_literal
from tillroll.storage.scratch import Workspace, materialize

# Maximum change in any log effect per iteration.
_MAX_STEP_SIZE = 2.0


def with_fitted_values(
    panel: DataFrame,
    series_col: str,
    date_col: str,
    value_col: str,
    tolerance: float = 1e-12,
    max_passes: int = 2000,
) -> DataFrame:
    """Add ``fitted``: level times effect, matching the ``value_col`` totals per series and per date.

    ``panel`` must have at most one row per series and date, no nulls, and only positive values.
    Missing cells are excluded from the fit, not treated as 0.
    """
    panel = materialize(panel)
    day = F.unix_date(date_col)
    daily_totals = sorted(panel.groupBy(day).agg(F.sum(value_col)).collect())
    if not daily_totals:
        return panel.withColumn("fitted", F.lit(None).cast("double"))
    days, observed = (list(column) for column in zip(*daily_totals))
    calendar = panel.sparkSession.tvf.posexplode(array_literal(days, "array<int>"))
    indexed = panel.join(
        calendar.toDF("place", "day_number"), day == F.col("day_number")
    )

    with Workspace() as workspace:
        series_totals = workspace.store(
            indexed.groupBy(series_col).agg(
                F.sum(value_col).alias("total"), F.collect_list("place").alias("places")
            )
        )

        def predict_totals(log_effects: np.ndarray) -> np.ndarray:
            level_sums = sorted(
                series_totals.select(_series_level(log_effects), "places")
                .select("level", F.explode("places").alias("place"))
                .groupBy("place")
                .sum("level")
                .collect()
            )
            return np.exp(log_effects) * [total for _, total in level_sums]

        log_effects = _fit_log_effects(
            predict_totals, np.array(observed, float), tolerance, max_passes
        )
        levels = materialize(
            series_totals.select(series_col, _series_level(log_effects))
        )
    fitted = F.col("level") * _lookup_effect(log_effects, F.col("place"))
    return indexed.join(levels, series_col).select(
        *panel.columns, fitted.alias("fitted")
    )


def _lookup_effect(log_effects: np.ndarray, date_index: Column) -> Column:
    return array_literal(np.exp(log_effects).tolist(), "array<double>")[date_index]


def _series_level(log_effects: np.ndarray) -> Column:
    exposure = F.aggregate(
        "places",
        F.lit(0.0),
        lambda acc, date_index: acc + _lookup_effect(log_effects, date_index),
    )
    return (F.col("total") / exposure).alias("level")


def _fit_log_effects(
    predict_totals: Callable[[np.ndarray], np.ndarray],
    observed: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    """Fit log effects so predicted totals match ``observed``; their difference is the gradient."""
    log_effects = np.log(observed / predict_totals(np.zeros_like(observed)))
    gradient = predict_totals(log_effects) - observed
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step = _lbfgs_step(gradient, observed, history)
    for _ in range(max_passes):
        if np.abs(gradient / observed).max() <= tolerance:
            return log_effects
        step = step / max(1, np.abs(step).max() / _MAX_STEP_SIZE)
        new_gradient = predict_totals(log_effects + step) - observed
        if step @ new_gradient > -0.9 * (step @ gradient):
            # The step overshot: the slope now rises about as steeply as it fell, so backtrack.
            step = step / 2
            continue
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        log_effects = log_effects + step
        gradient = new_gradient
        step = _lbfgs_step(gradient, observed, history)
    raise RuntimeError(f"the fit did not settle within {max_passes} passes")


def _lbfgs_step(
    gradient: np.ndarray,
    observed: np.ndarray,
    history: list[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Apply the two-loop recursion of Nocedal (1980) to past steps and their gradient changes."""
    alphas = []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ gradient / (step @ gradient_delta))
        gradient = gradient - alphas[-1] * gradient_delta
    direction = gradient / observed
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return -direction
