"""NumPy kernels that run on the executors and decompose a single series as described in ``features``.

The decomposition makes dozens of passes over each series, plus one per pair of covariates. Spark interprets array
expressions element by element, so NumPy is used instead. Missing values are NaN; a covariate is either missing
entirely or not at all.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gridweek.functions.clock import HOURS_PER_WEEK
from gridweek.settings import RUNUP, SEASONAL_PERIOD

# Lengths of the trailing windows over which offsets are aggregated before each horizon.
TRAILING_WINDOW_HOURS = {
    "closing_month": RUNUP,
    "closing_week": HOURS_PER_WEEK,
    "closing_day": SEASONAL_PERIOD,
    "closing_hours": 4,
}

# Past covariates rarely matter, so their slopes are shrunk as if this many hours had shown no effect.
_SHRINKAGE_HOURS = 2 * SEASONAL_PERIOD
# Converts the MAE of normal errors to a standard deviation. This estimate is far less sensitive to outliers.
_MAE_TO_SIGMA = np.sqrt(np.pi / 2)
_WINDOW_BATCH_SIZE = 256


def slopes_and_evidence(
    horizon: int,
    n_known: int,
    actual: np.ndarray,
    believed: np.ndarray,
    evidence: np.ndarray,
    *covariates: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit covariate slopes on day-over-day differences, which remove daily seasonality and slow level shifts.

    Short series carry little information, so their slopes are shrunk more. The optional prior slopes in ``believed``
    add one equation per covariate, weighted by ``evidence``. The first ``n_known`` covariates are exempt from the
    ``_SHRINKAGE_HOURS`` penalty. Returns the slopes and each covariate's sum of squared differences.
    """
    history = actual[:-horizon]
    covariate_matrix = np.reshape(covariates, (len(covariates), len(actual)))
    is_observed = ~np.isnan(history)
    pair_idx = (
        np.flatnonzero(is_observed[SEASONAL_PERIOD:] & is_observed[:-SEASONAL_PERIOD])
        + SEASONAL_PERIOD
    )
    diffs = _nan_to_zero(
        covariate_matrix[:, pair_idx] - covariate_matrix[:, pair_idx - SEASONAL_PERIOD]
    )
    gram = diffs @ diffs.T
    moments = diffs @ (history[pair_idx] - history[pair_idx - SEASONAL_PERIOD])
    sum_squares = gram.diagonal()
    prior_weights = (
        _SHRINKAGE_HOURS * sum_squares / np.count_nonzero(diffs, axis=1).clip(1)
    )
    prior_weights[:n_known] = 0
    if len(believed):
        prior_weights = np.fmax(evidence, prior_weights)
        moments += prior_weights * _nan_to_zero(believed)
    # Rescale to a unit diagonal, regardless of covariate magnitude. A constant covariate gets slope 0.
    norms = np.sqrt((sum_squares + prior_weights) * (1 + 4 / is_observed.sum()))
    norms[norms == 0] = 1
    scaled_gram = gram / norms / norms[:, None]
    np.fill_diagonal(scaled_gram, 1)
    return np.linalg.solve(scaled_gram, moments / norms) / norms, sum_squares


def take_apart(
    horizon: int,
    n_known: int,
    scored: Sequence[int],
    actual: np.ndarray,
    *arrays: np.ndarray,
) -> tuple:
    """Decompose a series and return the columns of ``with_features`` in order.

    Takes the same inputs as ``slopes_and_evidence``, plus ``scored``: the indices of the covariates to also return
    as z-scores.
    """
    slopes, _ = slopes_and_evidence(horizon, n_known, actual, *arrays)
    history = actual[:-horizon]
    covariates = arrays[2:]
    observed_idx = np.flatnonzero(~np.isnan(history))
    effects = (
        slope * values
        for slope, values in zip(slopes, covariates)
        if slope and not np.isnan(values[0])
    )
    total_effect = sum(effects, np.zeros(len(actual)))
    seasonal = _mean_by_hour_of_day(
        history - total_effect[: len(history)],
        history[observed_idx[-1]] - total_effect[len(history) - 1],
    )
    profiles = total_effect + seasonal[np.arange(len(actual)) % SEASONAL_PERIOD]
    residuals = history - profiles[: len(history)]
    scale = _MAE_TO_SIGMA * round(
        float(_stable_mean(np.abs(residuals[observed_idx]))), 12
    )
    offsets = residuals / (scale or np.nan)
    window_medians = {
        hours: _trailing_medians(offsets, horizon, hours)
        for hours in TRAILING_WINDOW_HOURS.values()
    }
    # Measure how much the spread of last week's offsets around their median exceeds the scale, as a fraction of it.
    abs_deviations = np.abs(
        offsets[-HOURS_PER_WEEK:] - window_medians[HOURS_PER_WEEK][0]
    )
    excess_volatility = (
        0.0
        if np.isnan(abs_deviations).all()
        else _MAE_TO_SIGMA * np.nanmean(abs_deviations) - 1
    )
    z_scores = _scores(seasonal, seasonal), *(
        _scores(covariates[i], covariates[i][observed_idx]) for i in scored
    )
    return (
        np.int32(len(observed_idx)),
        scale,
        excess_volatility,
        slopes,
        profiles,
        offsets,
        *window_medians.values(),
        *z_scores,
    )


def _nan_to_zero(values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), 0, values)


def _stable_mean(values: np.ndarray) -> float:
    """Compute the mean from differences to the first value, so that it is exact for a constant array."""
    return values[0] + (values - values[0]).mean()


def _mean_by_hour_of_day(values: np.ndarray, default: float) -> np.ndarray:
    """Average the non-NaN values at each index modulo 24, as in ``_stable_mean``. Empty groups get ``default``."""
    days = np.append(values, np.full(-len(values) % SEASONAL_PERIOD, np.nan)).reshape(
        -1, SEASONAL_PERIOD
    )
    is_observed = ~np.isnan(days)
    first = days[is_observed.argmax(axis=0), np.arange(SEASONAL_PERIOD)]
    counts = is_observed.sum(axis=0)
    return np.where(
        counts, first + _nan_to_zero(days - first).sum(axis=0) / counts.clip(1), default
    )


def _trailing_medians(
    offsets: np.ndarray, horizon: int, window_hours: int
) -> np.ndarray:
    """Return the median non-NaN offset in the window before each horizon boundary, from the origin backwards."""
    windows = sliding_window_view(
        np.append(np.full(window_hours, np.nan), offsets), window_hours
    )
    window_ends = np.arange(len(offsets), -horizon - 1, -horizon).clip(0)
    medians = []
    for start in range(0, len(window_ends), _WINDOW_BATCH_SIZE):
        sorted_windows = np.sort(
            windows[window_ends[start : start + _WINDOW_BATCH_SIZE]]
        )
        rows = np.arange(len(sorted_windows))
        counts = window_hours - np.isnan(sorted_windows).sum(axis=1)
        medians.append(
            (
                sorted_windows[rows, (counts - 1) // 2]
                + sorted_windows[rows, counts // 2]
            )
            / 2
        )
    return np.concatenate(medians)


def _scores(values: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return z-scores using the mean and standard deviation of ``reference``, or zeros if it is constant or NaN."""
    mean = _stable_mean(reference)
    std = np.sqrt(np.mean((reference - mean) ** 2))
    return (values - mean) / std if std > 0 else np.zeros(len(values))
