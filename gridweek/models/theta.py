"""The Theta method, implemented as exponential smoothing with drift (Hyndman and Billah, 2003)."""

from gridweek.functions.arrays import let, mean, total
from gridweek.functions.clock import HOURS_PER_WEEK
from gridweek.functions.columns import double, struct_expr
from gridweek.models.base import Model
from gridweek.operators.long_gaps import CLOCK
from gridweek.operators.panel import PAST_BY_HOUR, Panel
from gridweek.settings import SEASONAL_PERIOD

_ALPHA = double(0.2)


class Theta(Model):
    """Forecasts the smoothed level plus half the linear trend, both estimated after removing daily seasonality."""

    name = "theta"
    hourly = {
        "theta_mean": f"""theta_fit.level + hour_means[t % {SEASONAL_PERIOD}]
            + theta_fit.trend / 2 * (step - 1 + (1 - pow(1 - {_ALPHA}, span)) / {_ALPHA})""",
        "theta_sigma": f"theta_fit.rmse * sqrt(1 + {_ALPHA} * {_ALPHA} * (step - 1))",
    }

    def prepare(self, panel: Panel) -> Panel:
        deseasonalised = f"transform(target, (value, t) -> value - hour_means[t % {SEASONAL_PERIOD}])"
        fit_expr = struct_expr(
            level="last.level",
            rmse=f"sqrt(try_divide(last.squared_errors + {_gap_squared_errors_expr()}, span - 1))",
            trend=_trend_slope_expr(),
        )
        fit_expr = let(
            "adjusted",
            deseasonalised,
            let("last", _smoothing_expr("adjusted", "adjusted[0]"), fit_expr),
        )
        return panel.add(
            hour_means=f"transform({PAST_BY_HOUR}, hours -> {_hourly_mean_expr()})"
        ).add(theta_fit=fit_expr)


def _hourly_mean_expr() -> str:
    """Return SQL for the target mean over the indexes ``hours`` and the same hour of the day in long gaps."""
    same_hour = f"filter(repeated, hour -> hour.t % {SEASONAL_PERIOD} = hours[0])"
    gap_sum = total(same_hour, "value.more * (target[value.t] - packed)")
    count = f"size(hours) + (span - n_hours) / {SEASONAL_PERIOD}"
    return let(
        "packed",
        mean("transform(hours, t -> get(target, t))"),
        f"packed + {gap_sum} / ({count})",
    )


def _trend_slope_expr() -> str:
    """Return SQL for the least-squares slope of ``adjusted`` over time. Repeats of an hour count at their midpoint."""
    midpoint = f"value.clock + {HOURS_PER_WEEK // 2} * (value.more + 1)"
    packed_sum = total(
        f"transform(adjusted, (value, t) -> value * ({CLOCK} - (span - 1) / 2))"
    )
    gap_sum = total(
        "repeated", f"value.more * adjusted[value.t] * ({midpoint} - (span - 1) / 2)"
    )
    return f"try_divide({packed_sum} + {gap_sum}, (pow(span, 3) - span) / 12)"


def _gap_squared_errors_expr() -> str:
    """Return SQL for the sum of squared errors in long gaps.

    The effect of the initial level decays within a week, so every repeat of a week has the errors of its second pass.
    """
    week = f"slice(adjusted, value.start + 1, {HOURS_PER_WEEK})"
    first_pass = _smoothing_expr(week, "adjusted[value.start]")
    return total(
        "folds",
        f"value.weeks * {_smoothing_expr(week, f'{first_pass}.level')}.squared_errors",
    )


def _smoothing_expr(values: str, initial_level: str) -> str:
    """Return SQL that smooths ``values`` from ``initial_level``, giving the final ``level`` and total ``squared_errors``."""
    return f"""aggregate(
        {values},
        named_struct('level', {initial_level}, 'squared_errors', 0D),
        (state, seen) -> named_struct(
            'level', state.level + {_ALPHA} * (seen - state.level),
            'squared_errors', state.squared_errors + (seen - state.level) * (seen - state.level)))"""
