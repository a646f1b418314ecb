"""Covariate regression with a recursive autoregressive forecast of its residuals."""

from gridweek.functions.arrays import (
    forecast_variance_ratios,
    least_squares,
    let,
    forecast_autoregression,
    tail,
    total,
    weighted_sum,
)
from gridweek.models import regression
from gridweek.models.base import Model
from gridweek.operators.long_gaps import gap_weighted
from gridweek.operators.panel import Panel
from gridweek.settings import SEASONAL_PERIOD

_LAGS = (1, SEASONAL_PERIOD)
_RIDGE = "1e-9"


class Recursive(Model):
    """Predicts each residual from its one-hour and one-day lags, feeding predictions back in for later steps."""

    name = "recursive"
    needs_covariates = True
    responses = "coefficients"
    hourly = {
        "recursive_mean": "expected[t] + next_residuals[step - 1]",
        "recursive_sigma": "step_rmse * sqrt(residual_growth[step - 1])",
    }

    def prepare(self, panel: Panel) -> Panel:
        n_equations = f"greatest(n_hours - {SEASONAL_PERIOD}, 0)"
        shifted = (
            f"slice(residuals, {SEASONAL_PERIOD + 1 - lag}, {n_equations})"
            for lag in (0, *_LAGS)
        )
        current, *lagged = (
            gap_weighted(residuals, first=SEASONAL_PERIOD) for residuals in shifted
        )
        lag_matrix = f"array({', '.join(lagged)})"
        # Weights whose absolute values sum to more than 1 could make the forecast diverge.
        damped_weights = "transform(free, weight -> weight / greatest(1, abs(free[0]) + abs(free[1])))"
        weights_by_lag = {
            lag: f"lag_weights[{index}]" for index, lag in enumerate(_LAGS)
        }
        errors = weighted_sum(
            current, lag_matrix, "transform(lag_weights, weight -> -weight)"
        )
        horizon = panel.spec.horizon
        return (
            regression.with_fit(panel)
            .add(residuals=regression.RESIDUALS)
            .add(
                lag_weights=let(
                    "free",
                    least_squares(lag_matrix, current, ridge=_RIDGE),
                    damped_weights,
                )
            )
            .add(
                step_rmse=f"sqrt({total(errors, 'value * value')} / greatest(span - {SEASONAL_PERIOD}, 1))",
                next_residuals=forecast_autoregression(
                    tail("residuals", SEASONAL_PERIOD),
                    f"array_repeat(0D, {horizon})",
                    weights_by_lag,
                ),
                residual_growth=forecast_variance_ratios(horizon, weights_by_lag),
            )
        )
