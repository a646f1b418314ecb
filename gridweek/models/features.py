"""Features normalized across regions, for the global models that train on all series at once.

Regions differ in magnitude, level and daily seasonality, so each series is first decomposed into:

profile    the linear effect of the covariates plus the hour-of-day seasonal component
scale      the typical deviation of the target from its profile
offset     the residual for one hour, in units of the scale
anchor     the baseline forecast, which assumes that last week's median offset persists
surprise   the offset minus last week's median offset; this is the label for shared models

The history is split into horizon-length windows ending at the forecast origin, and each hour only uses aggregates
from before its own window. Training examples therefore match what is available at inference time. Offsets are only
used as differences: they sum to zero over the history, so their level would leak future values. Nothing is
clipped; outliers are handled by medians here and by robust losses in the models. All statistics use observed
hours only, so they do not depend on the length of a gap.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline_outer, lit

from gridweek.functions.arrays import let
from gridweek.functions.clock import HOURS_PER_WEEK, add_hours
from gridweek.functions.columns import to_aliased_columns
from gridweek.functions.kernels import hourly_udf
from gridweek.models import decomposition
from gridweek.operators.panel import DAY_OF_WEEK, HOUR_OF_DAY, Panel
from gridweek.settings import MIN_HISTORY, RUNUP, SEASONAL_PERIOD, WEEKEND, ForecastSpec

LAG_NAMES = {1: "hour_ago", SEASONAL_PERIOD: "day_ago", HOURS_PER_WEEK: "week_ago"}
# The scale is estimated in-sample, so inflate it: the shorter the history, the more it understates the error.
SIGMA = f"scale * sqrt(1 + 2 * {HOURS_PER_WEEK} / n_observed)"

_ARRAY = "array<double>"
_LEARNED_COLUMNS = ("learnt_slopes", "learnt_evidence")


class Features:
    """Per-hour SQL feature expressions for a panel processed by ``with_features``.

    ``in_advance`` holds the features available a full horizon ahead, and ``lags`` those available one hour
    ahead. ``doubts`` holds the predictors of forecast uncertainty, also known in advance. None of them is ever null.
    """

    def __init__(self, spec: ForecastSpec):
        horizons_back = f"int(({spec.horizon} - step) / {spec.horizon})"
        month_median, week_median, day_median, hours_median = (
            f"{name}[{horizons_back}]" for name in decomposition.TRAILING_WINDOW_HOURS
        )
        lead = f"(pmod(step - 1, {spec.horizon}) + 1)"

        def lag_expr(lag: int) -> str:
            return f"coalesce(get(offsets, t - {lag}) - {week_median}, 0)"

        self.anchor = (
            f"profiles[t] + scale * coalesce({week_median}, {month_median}, 0)"
        )
        self.surprise = f"offsets[t] - {week_median}"
        self.lags = {name: lag_expr(lag) for lag, name in LAG_NAMES.items()}
        last_week = f"sequence(n_hours - {HOURS_PER_WEEK}, n_hours - 1)"
        self.last_surprises = let(
            "step", "1", f"transform({last_week}, t -> {lag_expr(0)})"
        )
        self.scores = {
            f"{name}_score": f"{name}_scores[t]"
            for name in spec.internal.announced_covariates
        }
        self.in_advance = {
            "weeks_ago": lag_expr(
                HOURS_PER_WEEK * math.ceil(spec.horizon / HOURS_PER_WEEK)
            ),
            "recent_shift": f"coalesce({week_median} - {month_median}, 0)",
            "fading_day": f"coalesce({day_median} - {week_median}, 0) * exp(-{lead} / {2 * SEASONAL_PERIOD})",
            "fading_hours": f"coalesce({hours_median} - {week_median}, 0) * exp(-{lead} / {SEASONAL_PERIOD // 2})",
            **self.scores,
            "hour_score": f"hour_scores[t % {SEASONAL_PERIOD}]",
            "hour_sine": f"sin(2 * pi() / {SEASONAL_PERIOD} * ({HOUR_OF_DAY}))",
            "hour_cosine": f"cos(2 * pi() / {SEASONAL_PERIOD} * ({HOUR_OF_DAY}))",
            "week_phase": f"({DAY_OF_WEEK} - 3) / 3",
            "weekend_score": "weekend[t]",
        }
        self.doubts = {
            "lead_score": f"ln({lead} / {SEASONAL_PERIOD}) / 2",
            "evidence_score": f"ln(n_observed / {RUNUP})",
            "restlessness_score": "restlessness",
            "hour_score": self.in_advance["hour_score"],
            **self.scores,
        }


def with_features(panel: Panel) -> Panel:
    """Add the per-series columns that ``Features`` reads."""
    if panel.has("offsets"):
        return panel
    spec = panel.spec.internal
    covariates = _covariate_names(panel.spec)
    score_indices = {
        f"{name}_scores": covariates.index(name) for name in spec.announced_covariates
    }
    array_cols = (
        "slopes",
        "profiles",
        "offsets",
        *decomposition.TRAILING_WINDOW_HOURS,
        "hour_scores",
        *score_indices,
    )
    fields = {
        "n_observed": "int",
        "scale": "double",
        "restlessness": "double",
        **dict.fromkeys(array_cols, _ARRAY),
    }
    kernel = partial(
        decomposition.take_apart,
        spec.horizon,
        len(spec.known_covariates),
        list(score_indices.values()),
    )
    return replace(
        panel, rows=panel.rows.select("*", _apply_series_kernel(panel, kernel, fields))
    )


def materialize_features(panel: Panel) -> Panel:
    """Materialize the features so that training and the subsequent forecast can both reuse them."""
    return with_features(panel.with_target()).staged("features")


def rehearsals(panel: Panel) -> Panel:
    """Build two backtest folds per series, with features recomputed at earlier origins whose actuals are known.

    The first origin is one horizon back and uses the full history. The second is two horizons back and, like a daily
    run, uses only the last ``RUNUP`` hours. Profile and scale are fitted without the hours after each origin, so the
    errors there are out-of-sample.
    """
    spec = panel.spec.internal
    start_indices = f"array(0, greatest(n_hours - {2 * spec.horizon + RUNUP}, 0))"
    folds_df = panel.rows.selectExpr(
        "*", f"posexplode({start_indices}) AS (earlier, skipped)"
    )
    folds_df = folds_df.withColumn(
        "n_hours", expr(f"n_hours - (earlier + 1) * {spec.horizon} - skipped")
    )
    hourly_cols = (*spec.delivered_covariates, WEEKEND, "actual")
    columns = to_aliased_columns(
        week_hour=f"(week_hour + skipped) % {HOURS_PER_WEEK}",
        target="slice(target, skipped + 1, n_hours)",
        last_value="target[skipped + n_hours - 1]",
        **{
            name: f"slice({name}, skipped + 1, n_hours + {spec.horizon})"
            for name in hourly_cols
        },
    )
    has_min_history = f"size(array_compact(slice(actual, skipped + 1, greatest(n_hours, 0)))) >= {MIN_HISTORY}"
    origin = add_hours("origin", -spec.horizon * (col("earlier") + 1)).alias("origin")
    return with_features(
        replace(
            panel,
            rows=folds_df.where(has_min_history).select(
                *panel.keys, origin, "n_hours", *columns
            ),
        )
    )


def learn_slopes(panel: Panel) -> DataFrame:
    """Fit a slope and its evidence weight for each covariate, from the history of each series.

    A panel joined with this table uses the slopes as priors for its profiles. The level and daily seasonality
    change over the year, so they are always estimated from the panel itself.
    """
    kernel = partial(
        decomposition.slopes_and_evidence,
        panel.spec.horizon,
        len(panel.spec.known_covariates),
    )
    fields = dict.fromkeys(_LEARNED_COLUMNS, _ARRAY)
    return panel.fittable().rows.select(
        "item_id", _apply_series_kernel(panel, kernel, fields)
    )


def _covariate_names(spec: ForecastSpec) -> list[str]:
    return [*spec.internal.known_covariates, *spec.internal.past_covariates]


def _apply_series_kernel(
    panel: Panel, kernel: Callable[..., tuple], fields: Mapping[str, str]
) -> Column:
    """Expand a kernel's output ``fields`` into columns. As in ``Panel.add``, a generator ensures it runs only once."""
    prior_cols = (
        col(name) if panel.has(name) else lit(None).cast(_ARRAY)
        for name in _LEARNED_COLUMNS
    )
    return inline_outer(
        array(
            hourly_udf(kernel, fields)(
                "actual", *prior_cols, *_covariate_names(panel.spec)
            )
        )
    )
