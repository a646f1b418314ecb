"""Per-series least-squares regression of the target on the known covariates."""

from pyspark.sql import DataFrame

from gridweek.functions.arrays import typed_array, dot, least_squares, weighted_sum
from gridweek.functions.columns import to_aliased_columns
from gridweek.models.base import Model
from gridweek.operators.long_gaps import past_mean, past_root_mean_square, gap_weighted
from gridweek.operators.panel import Panel
from gridweek.settings import WEEK_AHEAD, ForecastSpec

RESIDUALS = "transform(target, (value, t) -> value - expected[t])"
FIT_RMSE = past_root_mean_square(RESIDUALS)
# Ridge penalty as a fraction of each covariate's variance, just large enough to stabilise collinear covariates.
RIDGE = "1e-9"

_SHORT_NAMES = {"volume_green": "green", "air_temperature": "temperature"}


def get_terms(spec: ForecastSpec) -> dict[str, str]:
    """Map each coefficient name to its covariate column."""
    return {
        f"coef_{_SHORT_NAMES.get(name, name)}": name
        for name in spec.internal.known_covariates
    }


TERMS = get_terms(WEEK_AHEAD)
PARAMETERS = ("intercept", *TERMS)


def with_fit(panel: Panel, covariates: str | None = None) -> Panel:
    """Regress the target history on an array of covariates, by default the known ones.

    Adds the target mean (``level``), the covariate means (``centres``), the centred covariates
    (``deviations``), the ``coefficients``, and the fitted value (``expected``) for each hour of the
    history and the horizon. A constant or null covariate gets a coefficient of 0.
    """
    if panel.has("expected"):
        return panel
    covariates = covariates or typed_array(panel.spec.internal.known_covariates)
    return _with_fitted_values(
        _center_columns(panel, covariates).add(coefficients=_least_squares_expr())
    )


def with_stored_fit(panel: Panel, parameters: DataFrame) -> Panel:
    """Add the same columns as ``with_fit``, using stored coefficients trained on a longer history.

    The level still comes from the panel, which absorbs level shifts since training and the bias between
    weather sources. A series is refitted if it has no stored coefficients, is missing a covariate used in
    training, or has a non-constant covariate that was not used in training.
    """
    stored_coefficients = parameters.selectExpr(
        "item_id", f"{typed_array(get_terms(panel.spec), 'DOUBLE')} AS stored"
    )
    covariates = typed_array(panel.spec.internal.known_covariates)
    has_variance = "exists(slice(deviations[i], 1, n_hours), value -> value <> 0)"
    mismatches = f"filter({covariates}, (hours, i) -> IF(stored[i] = 0, {has_variance}, hours[0] IS NULL))"
    coefficients = f"IF(stored IS NOT NULL AND size({mismatches}) = 0, stored, {_least_squares_expr()})"
    return _with_fitted_values(
        _center_columns(panel.joined(stored_coefficients), covariates).add(
            coefficients=coefficients
        )
    )


def fit(panel: Panel) -> DataFrame:
    """Return one row per fittable series with ``n_hours``, the intercept, the coefficients and the in-sample ``rmse``."""
    parameters = to_aliased_columns(
        n_hours="bigint(span)",
        intercept=f"level - {dot('coefficients', 'centres')}",
        **{
            name: f"coefficients[{index}]"
            for index, name in enumerate(get_terms(panel.spec))
        },
        rmse=FIT_RMSE,
    )
    return with_fit(panel.fittable()).rows.select(*panel.keys, *parameters)


def prediction() -> str:
    """Return a SQL expression that applies the parameters from ``fit`` to the covariates in the same row."""
    return "intercept" + "".join(
        f" + IF({name} = 0, 0, {name} * double({column}))"
        for name, column in TERMS.items()
    )


def apply(parameters: DataFrame, horizon: DataFrame) -> DataFrame:
    """Forecast horizon rows from stored parameters, falling back to ``last_value`` for series that have none."""
    joined = horizon.where("last_value IS NOT NULL").join(parameters, "item_id", "left")
    moments = to_aliased_columns(
        mean=f"IF(intercept IS NULL, last_value, {prediction()})",
        sigma="coalesce(rmse, 0)",
    )
    return joined.select("item_id", "time", "step", *moments)


class Regression(Model):
    """Linear regression on forecast green production, the weekend indicator and temperature."""

    name = "regression"
    needs_covariates = True
    responses = "coefficients"
    hourly = {"regression_mean": "expected[t]", "regression_sigma": "fit_rmse"}

    def prepare(self, panel: Panel) -> Panel:
        return with_fit(panel).add(fit_rmse=FIT_RMSE)


def _center_columns(panel: Panel, covariates: str) -> Panel:
    covariate_means = f"transform({covariates}, hours -> coalesce({past_mean('slice(hours, 1, n_hours)')}, 0))"
    return panel.add(level=past_mean("target"), centres=covariate_means).add(
        swings="transform(target, value -> value - level)",
        deviations=f"""zip_with({covariates}, centres, (hours, centre) ->
            transform(hours, value -> coalesce(value - centre, 0)))""",
    )


def _least_squares_expr() -> str:
    columns = (
        f"transform(deviations, hours -> {gap_weighted('slice(hours, 1, n_hours)')})"
    )
    return least_squares(columns, gap_weighted("swings"), relative_ridge=RIDGE)


def _with_fitted_values(panel: Panel) -> Panel:
    return panel.add(
        expected=weighted_sum(
            "array_repeat(level, size(weekend))", "deviations", "coefficients"
        )
    )
