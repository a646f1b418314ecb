"""The model base class, and helpers that run multiple models in a single pass over a panel."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame

from gridweek.functions.columns import double, to_aliased_columns, struct_expr
from gridweek.operators.panel import Panel
from gridweek.settings import DECILES, MIN_HISTORY, ForecastSpec

FORECAST_COLUMNS = ("mean", *DECILES)

_HOUR_COLUMNS = ("time", "step", "actual", "covered")


class Model(ABC):
    """Base class for forecasting models, which run in two stages: once per series, then once per horizon hour."""

    name: str
    needs_covariates = False

    # SQL expressions evaluated for each horizon hour, over the columns added by ``prepare``. Either these
    # or the subsequent ``predict`` call must produce ``<name>_mean`` and ``<name>_sigma``.
    hourly: Mapping[str, str]
    # Offset of each decile from the mean, in standard deviations.
    spread: Mapping[str, str] = {
        name: double(NormalDist().inv_cdf(level)) for name, level in DECILES.items()
    }
    # Hourly columns with fit diagnostics.
    details: Sequence[str] = ()
    # For models that use known covariates: the per-series array column with the change in the mean per unit of each.
    responses: str | None = None

    @abstractmethod
    def prepare(self, panel: Panel) -> Panel:
        """Add the model's per-series columns to the panel."""

    def hourly_formulas(self, spec: ForecastSpec) -> Mapping[str, str]:
        """Return ``hourly``. Override this if the expressions depend on the forecast spec."""
        return self.hourly

    def predict(self, horizon_df: DataFrame, spec: ForecastSpec) -> DataFrame:
        """Apply any hourly transformations that cannot be written as SQL expressions."""
        return horizon_df


def forecast(
    panel: Panel, models: Sequence[Model], keep: Sequence[str] = (), **extra_exprs: str
) -> DataFrame:
    """Return one row per horizon hour for each series that has a target, with a struct column per model.

    Each struct holds ``mean``, ``sigma``, the deciles and the model's diagnostics. A series that is too
    short to fit repeats its last value. No model adds a shuffle or a join. The output also includes the
    per-series columns in ``keep`` and the hourly expressions in ``extra_exprs``.
    """
    panel = panel.with_target()
    for model in models:
        panel = model.prepare(panel)
    hourly_exprs = {
        name: expr
        for model in models
        for name, expr in model.hourly_formulas(panel.spec).items()
    }
    horizon_df = panel.horizon(
        "n_hours",
        "last_value",
        "covered",
        *keep,
        actual="actual[t]",
        **hourly_exprs,
        **extra_exprs,
    )
    for model in models:
        horizon_df = model.predict(horizon_df, panel.spec)
    forecast_cols = to_aliased_columns(
        **{model.name: _forecast_struct_expr(model) for model in models}
    )
    return horizon_df.select(
        *panel.keys, *_HOUR_COLUMNS, *keep, *extra_exprs, *forecast_cols
    )


def forecast_single_model(panel: Panel, model: Model) -> DataFrame:
    """Run ``forecast`` for a single model and flatten its struct into columns."""
    return forecast(panel, [model]).select(
        *panel.keys, *_HOUR_COLUMNS, f"{model.name}.*"
    )


def unpivot_forecasts(forecasts_df: DataFrame, model_names: Sequence[str]) -> DataFrame:
    """Unpivot the given models' struct columns into one row per model, identified by ``model_name``."""
    struct_exprs = (
        struct_expr(
            model_name=f"'{name}'",
            **{column: f"`{name}`.{column}" for column in FORECAST_COLUMNS},
        )
        for name in model_names
    )
    return forecasts_df.selectExpr(
        "*", f"inline(array({', '.join(struct_exprs)}))"
    ).drop(*model_names)


def with_weighted_ensemble(
    forecasts_df: DataFrame, weights: Mapping[str, float], name: str
) -> DataFrame:
    """Add a struct column with the weighted sum of the models' means and of each decile."""
    weighted_sums = {
        column: " + ".join(
            f"{double(weight)} * `{model}`.{column}"
            for model, weight in weights.items()
            if weight
        )
        for column in FORECAST_COLUMNS
    }
    return forecasts_df.select(
        "*", *to_aliased_columns(**{name: struct_expr(**weighted_sums)})
    )


def _forecast_struct_expr(model: Model) -> str:
    is_fitted = f"n_hours >= {MIN_HISTORY}"
    mean = f"IF({is_fitted}, {model.name}_mean, last_value)"
    sigma = f"IF({is_fitted}, {model.name}_sigma, 0D)"
    return struct_expr(
        mean=mean,
        sigma=sigma,
        **{
            decile: f"{mean} + {z_score} * {sigma}"
            for decile, z_score in model.spread.items()
        },
        **{detail: f"IF({is_fitted}, {detail}, NULL)" for detail in model.details},
    )
