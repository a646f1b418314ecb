"""Linear quantile regression of the target on the covariates (Koenker and Bassett, 1978)."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from gridweek.functions.kernels import series_udf
from gridweek.models.regression import PARAMETERS, TERMS
from gridweek.operators.panel import OBSERVED_HOURS, Panel
from gridweek.settings import MIN_HISTORY

_COLUMNS = ("target", *TERMS.values())
_RELATIVE_GAP = 1e-6
_ABSOLUTE_GAP = 1e-12
_RANK_TOLERANCE = 1e-9


def fit(
    panel: Panel, percentiles: Sequence[int] = (10, 50, 90), max_iterations: int = 200
) -> DataFrame:
    """Return the parameters that minimise pinball loss on the observed hours, per series and ``level_pct``.

    ``converged`` is false where the solver could not confirm optimality within ``max_iterations``.
    """
    samples = (
        panel.add(observed=OBSERVED_HOURS)
        .where(f"size(observed) >= {MIN_HISTORY}")
        .add(
            **{
                f"seen_{name}": f"transform(observed, t -> {name}[t])"
                for name in _COLUMNS
            }
        )
        .add_column("level_pct", explode(lit(list(percentiles))))
    )
    fields = [
        *(f"{name} double" for name in (*PARAMETERS, "pinball")),
        "converged boolean",
    ]
    fit_udf = series_udf(partial(_fit_quantile, max_iterations), ", ".join(fields))
    fitted = samples.add_column(
        "solution",
        fit_udf(col("level_pct") / 100, *(f"seen_{name}" for name in _COLUMNS)),
    )
    return fitted.rows.selectExpr(
        *panel.keys, "level_pct", "bigint(size(observed)) AS n_hours", "solution.*"
    )


def _fit_quantile(
    max_iterations: int, level: float, target: np.ndarray, *covariates: np.ndarray
) -> tuple:
    """Fit one quantile in an orthonormal basis, so the result is robust to covariate scale and collinearity."""
    design = np.nan_to_num(np.column_stack(covariates).astype(float))
    means = design.mean(axis=0)
    scales = np.where(np.ptp(design, axis=0) > 0, design.std(axis=0), np.inf)
    standardised = np.column_stack([np.ones(len(target)), (design - means) / scales])
    basis, singular_values, right_vectors = np.linalg.svd(
        standardised, full_matrices=False
    )
    rank_mask = singular_values > _RANK_TOLERANCE * singular_values[0]

    basis_coefficients, converged = _solve_interior_point(
        basis[:, rank_mask], target, level, max_iterations
    )
    solution = (basis_coefficients / singular_values[rank_mask]) @ right_vectors[
        rank_mask
    ]
    coefficients = solution[1:] / scales + 0.0
    intercept = solution[0] - means @ coefficients
    return (
        intercept,
        *coefficients,
        _pinball_loss(target - intercept - design @ coefficients, level),
        converged,
    )


def _pinball_loss(errors: np.ndarray, level: float) -> float:
    return np.maximum(level * errors, (level - 1) * errors).mean()


def _solve_interior_point(
    design: np.ndarray, target: np.ndarray, level: float, max_iterations: int
) -> tuple[np.ndarray, bool]:
    """Minimise pinball loss with the primal-dual interior-point method of Portnoy and Koenker (1997).

    Each residual is split into a ``positive`` and a ``negative`` part, and each hour has a ``dual``
    variable between 0 and 1. The duality gap bounds how far the loss is from the optimum.
    """
    solution = design.T @ target
    residuals = target - design @ solution
    slack = np.abs(residuals).mean()
    positive = np.maximum(residuals, 0) + slack
    negative = np.maximum(-residuals, 0) + slack
    dual = np.full(len(target), 1 - level)
    dual_slack = np.full(len(target), level)
    for _ in range(max_iterations):
        duality_gap = (dual @ negative + dual_slack @ positive) / len(target)
        if (
            duality_gap
            <= _RELATIVE_GAP * _pinball_loss(positive - negative, level) + _ABSOLUTE_GAP
        ):
            return solution, True
        barrier = duality_gap / 20
        weight = 1 / (positive / dual_slack + negative / dual)
        rhs = positive - negative + barrier * (1 / dual - 1 / dual_slack)
        delta_solution = np.linalg.lstsq(
            (design.T * weight) @ design, design.T @ (weight * rhs)
        )[0]
        delta_dual = weight * (rhs - design @ delta_solution)
        delta_positive = (barrier + positive * delta_dual) / dual_slack - positive
        delta_negative = (barrier - negative * delta_dual) / dual - negative

        dual_step = _max_feasible_step(delta_dual / dual, -delta_dual / dual_slack)
        primal_step = _max_feasible_step(
            delta_positive / positive, delta_negative / negative
        )
        dual = dual + dual_step * delta_dual
        dual_slack = dual_slack - dual_step * delta_dual
        positive = positive + primal_step * delta_positive
        negative = negative + primal_step * delta_negative
        solution = solution + primal_step * delta_solution
    return solution, False


def _max_feasible_step(*relative_deltas: np.ndarray) -> float:
    """Return the largest step size, capped at 1, that keeps every variable at 1% or more of its current value."""
    return 0.99 / max(0.99, *(-deltas.min() for deltas in relative_deltas))
