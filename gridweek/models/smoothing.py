"""Additive seasonal exponential smoothing (Hyndman, Koehler, Snyder and Grose, 2002).

Each one-step error updates the level with weight ``alpha``, and the seasonal component for its hour of the day
with weight ``gamma``. The recurrence runs in NumPy, vectorised over all candidate parameter pairs of a series.
"""

import numpy as np
from pyspark.sql import DataFrame

from gridweek.functions.clock import HOURS_PER_WEEK
from gridweek.functions.kernels import series_udf
from gridweek.models.base import Model
from gridweek.operators.panel import Panel
from gridweek.settings import SEASONAL_PERIOD

ALPHAS = (0.05, 0.2, 0.5)
GAMMAS = (0.05, 0.2)

_SERIES_COLUMNS = ("target", "folds.start", "folds.weeks")
_TIE_DECIMALS = 9
_COARSE_STEP = 0.05
_REFINEMENT_ROUNDS = 2
_REFINEMENT_FACTOR = 4


class ExponentialSmoothing(Model):
    """Exponential smoothing with ``alpha`` and ``gamma`` selected per series by a small grid search."""

    name = "ets"
    hourly = {
        "ets_mean": f"smoothing.next_day[(step - 1) % {SEASONAL_PERIOD}]",
        "ets_sigma": f"""smoothing.rmse * sqrt(
            1 + smoothing.alpha * smoothing.alpha * (step - 1)
            + smoothing.gamma * ((step - 1) DIV {SEASONAL_PERIOD}) * (2 * smoothing.alpha + smoothing.gamma))""",
        "alpha": "smoothing.alpha",
        "gamma": "smoothing.gamma",
    }
    details = ("alpha", "gamma")

    def prepare(self, panel: Panel) -> Panel:
        fit_udf = series_udf(
            _fit_grid_search,
            "alpha double, gamma double, rmse double, next_day array<double>",
        )
        return panel.add_column("smoothing", fit_udf(*_SERIES_COLUMNS))


def tune_smoothing_params(panel: Panel) -> DataFrame:
    """Find the ``alpha`` and ``gamma`` that minimise each series' error, subject to ``alpha + gamma <= 1``."""
    search_udf = series_udf(_search, "alpha double, gamma double, rmse double")
    tuned = panel.fittable().add_column("best", search_udf(*_SERIES_COLUMNS))
    return tuned.rows.selectExpr(*panel.keys, "bigint(span) AS n_hours", "best.*")


def _run_smoothing(
    series: tuple[np.ndarray, ...], alphas: np.ndarray, gammas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of squared errors and the next day's forecast, for each alpha and each gamma in its row.

    Within a day only level updates affect the forecast, so the day's errors are a fixed linear function of its
    deviation from the start-of-day forecast. This reduces 24 recurrence steps to one matrix product.
    """
    values, fold_starts, fold_weeks = series
    skipped_days = dict(
        zip(fold_starts - fold_starts % SEASONAL_PERIOD, 7 * fold_weeks)
    )
    alphas = alphas[:, None, None]
    gammas = gammas[:, :, None]
    hours = np.arange(SEASONAL_PERIOD)
    lags = hours[None, :] - hours[:, None]
    error_matrix = np.eye(SEASONAL_PERIOD) - (lags > 0) * alphas * (
        1 - alphas
    ) ** np.maximum(lags - 1, 0)

    forecast = np.zeros_like(gammas) + np.resize(values, SEASONAL_PERIOD)
    sse = np.zeros_like(forecast)
    for start in range(SEASONAL_PERIOD, len(values), SEASONAL_PERIOD):
        day = values[start : start + SEASONAL_PERIOD]
        if start in skipped_days:
            deviation, gap_sse = _propagate_across_gap(
                day - forecast, skipped_days[start], error_matrix, alphas, gammas
            )
            forecast = day - deviation
            sse[..., 0] += gap_sse
        day_slice = slice(len(day))
        errors = (day - forecast[..., day_slice]) @ error_matrix[
            :, day_slice, day_slice
        ]
        sse[..., day_slice] += errors * errors
        forecast[..., day_slice] += gammas * errors
        forecast += alphas * errors.sum(axis=-1, keepdims=True)
    return sse.sum(axis=-1), np.roll(forecast, -len(values), axis=-1)


def _propagate_across_gap(
    deviation: np.ndarray,
    days: int,
    error_matrix: np.ndarray,
    alphas: np.ndarray,
    gammas: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the deviation from a constant target after ``days`` days, and the accumulated squared errors.

    The daily transition is linear, so it is applied using exponentiation by squaring.
    """
    error_matrix = error_matrix[:, None]
    deviation = deviation[..., None, :]
    sse = 0.0
    transition = np.eye(SEASONAL_PERIOD) - error_matrix @ (
        gammas[..., None] * np.eye(SEASONAL_PERIOD) + alphas[..., None]
    )
    cost = error_matrix @ error_matrix.mT
    while days:
        if days % 2:
            deviation, sse = (
                deviation @ transition,
                sse + deviation @ cost @ deviation.mT,
            )
        days = days // 2
        cost = cost + transition @ cost @ transition.mT
        transition = transition @ transition
    return deviation[..., 0, :], sse[..., 0, 0]


def _rmse(sse: float, series: tuple[np.ndarray, ...]) -> float:
    values, _, fold_weeks = series
    return np.sqrt(
        sse / max(len(values) + HOURS_PER_WEEK * fold_weeks.sum() - SEASONAL_PERIOD, 1)
    )


def _fit_grid_search(*series: np.ndarray) -> tuple:
    sse, next_day = _run_smoothing(
        series, np.array(ALPHAS), np.tile(GAMMAS, (len(ALPHAS), 1))
    )
    row, column = np.unravel_index(sse.round(_TIE_DECIMALS).argmin(), sse.shape)
    return (
        ALPHAS[row],
        GAMMAS[column],
        _rmse(sse[row, column], series),
        next_day[row, column],
    )


def _search(*series: np.ndarray) -> tuple:
    """Search a coarse grid over the whole range, then finer grids centred on the best pair."""
    step = _COARSE_STEP
    alphas = gammas = np.linspace(0, 1, round(1 / step) + 1)
    for _ in range(_REFINEMENT_ROUNDS + 1):
        alphas = alphas.clip(0, 1)
        feasible_gammas = gammas.clip(0, 1 - alphas[:, None])
        sse, _ = _run_smoothing(series, alphas, feasible_gammas)
        row, column = np.unravel_index(sse.argmin(), sse.shape)
        alpha = alphas[row]
        gamma = feasible_gammas[row, column]
        step /= _REFINEMENT_FACTOR
        offsets = step * np.arange(-_REFINEMENT_FACTOR, _REFINEMENT_FACTOR + 1)
        alphas, gammas = alpha + offsets, gamma + offsets
    return alpha, gamma, _rmse(sse[row, column], series)
