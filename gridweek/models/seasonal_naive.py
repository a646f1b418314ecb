"""Seasonal naive forecast, the baseline that the other models are compared against."""

from gridweek.models.base import Model
from gridweek.operators.long_gaps import past_root_mean_square
from gridweek.operators.panel import Panel
from gridweek.settings import SEASONAL_PERIOD

# In-sample errors of this model: each value minus the value one day earlier.
SEASONAL_DIFFS = f"transform(slice(target, {SEASONAL_PERIOD + 1}, n_hours), (later, t) -> later - target[t])"


class SeasonalNaive(Model):
    """Repeats the last day of history. The forecast error grows like a random walk with one step per day."""

    name = "seasonal_naive"
    hourly = {
        "seasonal_naive_mean": f"get(target, n_hours - {SEASONAL_PERIOD} + (step - 1) % {SEASONAL_PERIOD})",
        "seasonal_naive_sigma": f"day_error * sqrt(ceil(step / {SEASONAL_PERIOD}))",
    }

    def prepare(self, panel: Panel) -> Panel:
        return panel.add(
            day_error=past_root_mean_square(SEASONAL_DIFFS, first=SEASONAL_PERIOD)
        )
