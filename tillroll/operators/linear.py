"""Sparse linear solver that keeps the matrix and all vectors distributed.

Uses the conjugate gradient variant of Chronopoulos and Gear (1989), which needs one join and one
materialized table per iteration. The matrix is bucketed by column once; only vectors are shuffled.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.functions.measures import sum_or_zero
from tillroll.storage.scratch import Workspace, bucketed

# Solver state per unknown. pull is the matrix times the preconditioned residual (residual /
# diagonal), and step_pull is the matrix times the search direction (step).
_STATE_COLUMNS = ("diagonal", "solution", "residual", "pull", "step", "step_pull")


def solve_sparse(
    equations: DataFrame,
    entries: DataFrame,
    tolerance: float = 1e-11,
    max_passes: int = 500,
) -> DataFrame:
    """Solve a symmetric positive definite system, returning the ``solution`` for each ``row``.

    ``equations`` has an integer ``row``, the matrix's ``diagonal`` and the ``right_side``.
    ``entries`` has ``row``, ``column`` and ``entry`` for the off-diagonal elements. Iteration stops
    when the relative residual is within ``tolerance``.
    """
    with bucketed(entries, "column") as matrix:
        return _iterate_until_converged(equations, matrix, tolerance, max_passes)


def _iterate_until_converged(
    equations: DataFrame, matrix: DataFrame, tolerance: float, max_passes: int
) -> DataFrame:
    workspace = Workspace()
    zeros = (F.lit(0.0).alias(name) for name in ("solution", "step", "step_pull"))
    state = equations.select(
        "row", "diagonal", F.col("right_side").alias("residual"), *zeros
    )
    preconditioned = F.col("residual") / F.col("diagonal")
    dots = [
        sum_or_zero(F.col(name) * preconditioned).alias(name)
        for name in ("residual", "pull")
    ]
    initial_error = previous_error = alpha = None
    for _ in range(max_passes):
        vector = state.select(
            F.col("row").alias("column"), preconditioned.alias("value")
        )
        product = _with_matvec_product(
            state, matrix.join(vector.hint("shuffle_hash"), "column")
        )
        observation = Observation()
        state = workspace.store(product.observe(observation, *dots))
        workspace.release(keep_last=1)
        error = observation.get["residual"]
        curvature = observation.get["pull"]
        initial_error = initial_error or error
        if error <= tolerance**2 * initial_error:
            return state.select("row", "solution")
        beta = error / previous_error if previous_error else 0.0
        alpha = error / (curvature - (beta * error / alpha if alpha else 0.0))
        state = _update_state(state, alpha, beta)
        previous_error = error
    raise RuntimeError(f"the solution did not settle within {max_passes} passes")


def _with_matvec_product(state: DataFrame, terms: DataFrame) -> DataFrame:
    """Add the matrix-vector product, unioning the state with the terms to avoid a later join."""
    products = terms.select("row", (F.col("entry") * F.col("value")).alias("pull"))
    return (
        state.withColumn("pull", F.col("residual"))
        .unionByName(products, allowMissingColumns=True)
        .groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in _STATE_COLUMNS))
    )


def _update_state(state: DataFrame, alpha: float, beta: float) -> DataFrame:
    direction = F.col("residual") / F.col("diagonal") + beta * F.col("step")
    direction_matvec = F.col("pull") + beta * F.col("step_pull")
    return state.withColumns(
        {
            "step": direction,
            "step_pull": direction_matvec,
            "solution": F.col("solution") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_matvec,
        }
    )
