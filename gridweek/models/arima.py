"""Seasonal ARIMA with automatic order selection per series, following Hyndman and Khandakar (2008).

The mean daily profile is removed first if the series is seasonal. The remainder is seasonally differenced
if the daily profile is non-stationary, and first-differenced if the level is. A stepwise search on AICc
then selects the remaining orders. Candidates are fitted in the frequency domain (Whittle, 1953), where
filtering is a multiplication, so the search never loops over time steps. Imputed values carry no
information about the dynamics, so long gaps are shortened by whole days to less than three days.
"""

from functools import cache, partial, reduce

import numpy as np

from gridweek.functions.kernels import series_udf
from gridweek.models.base import Model
from gridweek.operators.panel import Panel
from gridweek.settings import MIN_HISTORY, SEASONAL_PERIOD

# A model has four polynomial factors, in this order: AR, MA, seasonal AR and seasonal MA.
_MAX_ORDERS = (2, 2, 1, 1)
_INITIAL_ORDERS = (1, 1, 1, 1)
_LAG_UNITS = (1, 1, SEASONAL_PERIOD, SEASONAL_PERIOD)
_EXPONENTS = (1, -1, 1, -1)
_INITIAL_COEFFICIENTS = (0.5, 0.1, 0.5, 0.1)

_SEASONALITY_F_THRESHOLD = 4
_KPSS_CRITICAL_VALUE = 0.463
_KPSS_WINDOW_DAYS = 4
_UNIT_ROOT_MARGIN = 0.995
_CONVERGENCE_TOLERANCE = 1e-5
_MIN_VARIANCE = 1e-20


class Arima(Model):
    """Univariate seasonal ARIMA model. ``orders`` is formatted like ``(1,0,1)(0,1,1)``.

    ``converged`` is false if the selected fit was still improving after ``max_iterations``.
    """

    name = "arima"
    hourly = {
        "arima_mean": "chosen.path[step - 1]",
        "arima_sigma": "chosen.sigmas[step - 1]",
        "orders": "chosen.orders",
        "converged": "chosen.converged",
    }
    details = ("orders", "converged")

    def __init__(self, max_iterations: int = 100):
        self.max_iterations = max_iterations

    def prepare(self, panel: Panel) -> Panel:
        kernel = partial(
            _select_order_and_forecast, panel.spec.horizon, self.max_iterations
        )
        forecast_udf = series_udf(
            kernel,
            "orders string, converged boolean, path array<double>, sigmas array<double>",
        )
        return panel.add_column("chosen", forecast_udf("target", "actual"))


def _select_order_and_forecast(
    steps: int, max_iterations: int, filled: np.ndarray, actual: np.ndarray
) -> tuple:
    if len(filled) < MIN_HISTORY:
        return None, None, None, None
    values = filled[_exclude_long_gaps(~np.isnan(actual[: len(filled)].astype(float)))]
    days = values[len(values) % SEASONAL_PERIOD :].reshape(-1, SEASONAL_PERIOD)
    profiles = days - days.mean(axis=1, keepdims=True)
    is_seasonal = (
        profiles.mean(axis=0).var() * (len(days) - 1)
        > _SEASONALITY_F_THRESHOLD * profiles.var(axis=0).mean()
    )
    seasonal_means = (
        days.mean(axis=0) if is_seasonal else np.full(SEASONAL_PERIOD, days.mean())
    )
    remainder = values - seasonal_means[np.arange(-len(values), 0) % SEASONAL_PERIOD]
    seasonal_d = _is_nonstationary(profiles, _KPSS_WINDOW_DAYS)
    d = _is_nonstationary(
        (
            remainder[SEASONAL_PERIOD:] - remainder[:-SEASONAL_PERIOD]
            if seasonal_d
            else remainder
        ),
        _KPSS_WINDOW_DAYS * SEASONAL_PERIOD,
    )
    differencing = np.convolve(
        _build_lag_polynomial([1] * d, 1),
        _build_lag_polynomial([1] * seasonal_d, SEASONAL_PERIOD),
    )
    stationary = np.convolve(remainder, differencing, "valid")
    factors, residuals, converged = _search(stationary, max_iterations)

    ar, ma, seasonal_ar, seasonal_ma = map(_build_lag_polynomial, factors, _LAG_UNITS)
    ar = reduce(np.convolve, (ar, seasonal_ar, differencing))
    ma = np.convolve(ma, seasonal_ma)
    forecast = np.resize(seasonal_means, steps) + _extrapolate_ar(
        ar, remainder, np.convolve(residuals, ma)[len(residuals) :], steps
    )
    sigmas = np.sqrt(
        np.mean(residuals**2)
        * np.cumsum(_extrapolate_ar(ar, np.zeros(0), ma, steps) ** 2)
    )
    p, q, seasonal_p, seasonal_q = map(len, factors)
    return (
        f"({p},{int(d)},{q})({seasonal_p},{int(seasonal_d)},{seasonal_q})",
        converged,
        forecast,
        sigmas,
    )


def _exclude_long_gaps(is_observed: np.ndarray) -> np.ndarray:
    """Return a mask that keeps observed hours and shortens each gap to at most two days plus its partial day."""
    starts = np.flatnonzero(np.append(True, is_observed[1:]))
    lengths = np.diff(starts, append=len(is_observed))
    return np.arange(len(is_observed)) < np.repeat(
        starts + MIN_HISTORY + lengths % SEASONAL_PERIOD, lengths
    )


def _is_nonstationary(values: np.ndarray, bandwidth: int) -> bool:
    """Run the KPSS test along the first axis, pooling over the second axis if there is one.

    Squared sums over a sliding window of length ``bandwidth`` give the long-run variance with Bartlett weights.
    """
    partial_sums = (values - values.mean(axis=0)).cumsum(axis=0)
    padding = np.zeros((bandwidth, *partial_sums.shape[1:]))
    long_run_variance = (
        np.sum(
            (
                np.concatenate([partial_sums, padding])
                - np.concatenate([padding, partial_sums])
            )
            ** 2
        )
        / bandwidth
    )
    return bool(
        np.sum(partial_sums**2) / len(partial_sums)
        > _KPSS_CRITICAL_VALUE * long_run_variance + _MIN_VARIANCE
    )


def _build_lag_polynomial(weights: np.ndarray, lag_unit: int) -> np.ndarray:
    """Return the coefficients of ``1 - w1 B^unit - w2 B^(2 unit) - ...``."""
    coefficients = np.zeros(len(weights) * lag_unit + 1)
    coefficients[::lag_unit] = [1, *np.negative(weights)]
    return coefficients


def _extrapolate_ar(
    ar: np.ndarray, history: np.ndarray, inputs: np.ndarray, steps: int
) -> np.ndarray:
    series = np.concatenate(
        [np.zeros(len(ar)), history[-len(ar) :], np.pad(inputs, (0, steps))[:steps]]
    )
    for hour in range(len(series) - steps, len(series)):
        series[hour] -= ar[:0:-1] @ series[hour - len(ar) + 1 : hour]
    return series[-steps:]


def _search(
    stationary: np.ndarray, max_iterations: int
) -> tuple[list[np.ndarray], np.ndarray, bool]:
    """Search orders stepwise until AICc stops improving. Return the factors, residuals and convergence flag."""
    n_obs = len(stationary)
    spectrum = np.fft.rfft(stationary)
    backshift = np.exp(-2j * np.pi * np.fft.rfftfreq(n_obs))

    @cache
    def fit(orders: tuple[int, ...]) -> tuple[list[np.ndarray], np.ndarray, bool]:
        factors, residual_spectrum, converged = _fit_whittle(
            spectrum, backshift, orders, max_iterations
        )
        return factors, np.fft.irfft(residual_spectrum, n_obs), converged

    def compute_aicc(orders: tuple[int, ...]) -> float:
        n_params = sum(orders) + 1
        return np.log(np.mean(fit(orders)[1] ** 2) + _MIN_VARIANCE) + 2 * n_params / (
            n_obs - n_params - 1
        )

    # A single day of data has no seasonal lags, so seasonal factors would only cancel out or scale the residuals away.
    max_orders = [
        order * (n_obs > unit) for order, unit in zip(_MAX_ORDERS, _LAG_UNITS)
    ]
    best = tuple(map(min, _INITIAL_ORDERS, max_orders))
    previous = None
    while best != previous:
        deltas = np.vstack(
            [np.eye(len(best), dtype=int), -np.eye(len(best), dtype=int)]
        )
        neighbours = map(tuple, (best + deltas).clip(0, max_orders).tolist())
        best, previous = min([best, *neighbours], key=compute_aicc), best
    return fit(best)


def _fit_whittle(
    spectrum: np.ndarray,
    backshift: np.ndarray,
    orders: tuple[int, ...],
    max_iterations: int,
) -> tuple[list[np.ndarray], np.ndarray, bool]:
    """Fit by damped Gauss-Newton on the residual spectrum, keeping every factor stationary and invertible."""
    terms = [
        (factor, lag)
        for factor, order in enumerate(orders)
        for lag in range(1, order + 1)
    ]
    factor_ids = np.array([factor for factor, _ in terms], dtype=int)
    shifts = (
        backshift
        ** np.array([_LAG_UNITS[factor] * lag for factor, lag in terms])[:, None]
    )
    factor_masks = factor_ids == np.arange(len(orders))[:, None]

    def apply_filter(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        gains = 1 - (factor_masks * weights) @ shifts
        residuals = spectrum * gains[0] * gains[2] / (gains[1] * gains[3])
        return gains, residuals, np.vdot(residuals, residuals).real

    weights = np.array(
        [_INITIAL_COEFFICIENTS[factor] * (lag == 1) for factor, lag in terms]
    )
    gains, residuals, loss = apply_filter(weights)
    damping = 1e-3
    converged = not terms or loss <= _MIN_VARIANCE
    for _ in range(0 if converged else max_iterations):
        jacobian = (
            np.take(_EXPONENTS, factor_ids)[:, None]
            * shifts
            * (residuals / gains)[factor_ids]
        )
        hessian = (jacobian.conj() @ jacobian.T).real + damping * loss * np.eye(
            len(terms)
        )
        try:
            trial_weights = weights + np.linalg.solve(
                hessian, (jacobian.conj() @ residuals).real
            )
        except np.linalg.LinAlgError:
            # AR and MA factors can cancel, making the system singular. Retry with more damping.
            damping *= 30
            continue
        trial_weights = np.concatenate(
            [_clip_to_stationary(trial_weights[mask]) for mask in factor_masks]
        )
        trial_result = apply_filter(trial_weights)
        improvement = 1 - trial_result[2] / loss
        if improvement > 0:
            weights, (gains, residuals, loss) = trial_weights, trial_result
        if (
            converged := abs(improvement) < _CONVERGENCE_TOLERANCE
            or loss <= _MIN_VARIANCE
        ):
            break
        damping *= 0.3 if improvement > 0 else 30
    return [weights[mask] for mask in factor_masks], residuals, bool(converged)


def _clip_to_stationary(weights: np.ndarray) -> np.ndarray:
    """Clip up to two weights so that the roots of their lag polynomial lie outside the unit circle."""
    second = weights[1:].clip(-_UNIT_ROOT_MARGIN, _UNIT_ROOT_MARGIN)
    limit = _UNIT_ROOT_MARGIN * (1 - second.sum())
    return np.concatenate([weights[:1].clip(-limit, limit), second])
