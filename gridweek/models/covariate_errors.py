"""Estimate covariate forecast errors and propagate them into the target's prediction intervals.

Models are validated on measured covariates, but a daily run only has solar and wind forecasts. Their error is
proportional to the forecast value and grows with lead time. Multiplied by the model's sensitivity to the covariate,
it adds a second error term to the target, which is largest in windy hours late in the week and zero on calm nights.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from statistics import NormalDist
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gridweek.functions.columns import double, to_aliased_columns
from gridweek.operators.forecast_issues import MEASUREMENT_LEAD_DAY
from gridweek.settings import DECILES, SEASONAL_PERIOD

# Hourly errors are autocorrelated, so a meaningful estimate needs at least a few days of data.
_MIN_HOURS = 4 * SEASONAL_PERIOD
_GROWTH_RATIO_GRID = np.linspace(0, 1, 1001)[:, None]


@dataclass(frozen=True)
class CovariateErrors:
    """Relative standard deviation of each covariate's forecast error on the first day, and its growth per day."""

    growth: Mapping[str, Sequence[float]] = field(default_factory=dict)

    @classmethod
    def fit(cls, revisions: DataFrame) -> Self:
        """Fit on the output of ``forecast_issues.compute_revisions``, pooled over all series.

        Only one row per covariate and pair of lead days is collected to the driver. Measurements are assumed to be
        exact, and the errors of two forecast issues independent. Any error they share cancels in their difference,
        so without measurements the result is a lower bound. Covariates with too few hours or only one lead day
        are skipped.
        """
        agg_exprs = to_aliased_columns(
            n_hours="sum(n_hours)", distance="sum(n_hours * distance) / sum(n_hours)"
        )
        lead_stats = (
            revisions.groupBy("covariate", "lead_day", "against_day")
            .agg(*agg_exprs)
            .toArrow()
            .to_pandas()
        )
        return cls(
            {
                name: _fit_error_growth(
                    *group[["lead_day", "against_day", "n_hours", "distance"]]
                    .to_numpy(float)
                    .T
                )
                for name, group in lead_stats.sort_values(
                    ["lead_day", "against_day"]
                ).groupby("covariate")
                if group.n_hours.sum() >= _MIN_HOURS and group.lead_day.nunique() > 1
            }
        )

    def updated(self, newer: Self) -> Self:
        """Merge in the estimates from ``newer``, keeping the current ones for covariates that it lacks."""
        return type(self)({**self.growth, **newer.growth})

    def variance(self, sensitivities: Mapping[str, str]) -> str:
        """Return a SQL expression for the variance added to a horizon hour, given the sensitivity to each covariate."""
        elapsed_days = f"((step - {(SEASONAL_PERIOD + 1) / 2}) / {SEASONAL_PERIOD})"
        error_terms = (
            f"({sensitivities[name]}) * {name}[t] * greatest({double(first_day)} + {double(per_day)} * {elapsed_days}, 0)"
            for name, (first_day, per_day) in self.growth.items()
            if name in sensitivities
        )
        return (
            " + ".join(f"coalesce(pow({term}, 2), 0)" for term in error_terms) or "0D"
        )


def widened(forecasts: DataFrame, variance: str) -> DataFrame:
    """Widen the deciles by an independent normal error, preserving the mean, the median and the quantile order.

    Distances from the median add in quadrature, which is exact for normal intervals and retains the asymmetry of
    skewed ones.
    """
    widened_deciles = {}
    for name, level in DECILES.items():
        z_score = NormalDist().inv_cdf(level)
        distance = f"hypot({name} - q50, {double(z_score)} * sqrt({variance}))"
        widened_deciles[name] = expr(
            f"IF({variance} > 0, q50 + sign({double(z_score)}) * {distance}, {name})"
        )
    return forecasts.withColumns(widened_deciles)


def _fit_error_growth(
    lead_days: np.ndarray,
    reference_days: np.ndarray,
    n_hours: np.ndarray,
    distances: np.ndarray,
) -> list[float]:
    """Fit the first-day error and its daily growth by weighted least squares.

    The split between the two is found by grid search. For each split, the overall scale has a closed-form solution.
    """
    sigmas = math.sqrt(math.pi / 2) * distances
    curves = np.hypot(
        *(
            (1 - _GROWTH_RATIO_GRID + _GROWTH_RATIO_GRID * (days - 1))
            * (days != MEASUREMENT_LEAD_DAY)
            for days in (lead_days, reference_days)
        )
    )
    scales = curves @ (n_hours * sigmas) / (curves**2 @ n_hours)
    best_idx = np.argmin((scales[:, None] * curves - sigmas) ** 2 @ n_hours)
    return [
        round(float(scales[best_idx] * ratio), 9)
        for ratio in (
            1 - _GROWTH_RATIO_GRID[best_idx, 0],
            _GROWTH_RATIO_GRID[best_idx, 0],
        )
    ]
