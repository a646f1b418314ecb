"""A global one-step-ahead model, applied recursively to its own predictions over the horizon."""

from collections.abc import Iterator, Mapping
from typing import Self

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from gridweek.functions.arrays import let, forecast_autoregression
from gridweek.functions.columns import double, to_aliased_columns, struct_expr
from gridweek.models.features import LAG_NAMES, SIGMA, Features
from gridweek.models.shared import SharedModel, EarlyStopping
from gridweek.operators.panel import Panel
from gridweek.settings import ForecastSpec
from gridweek.storage.versions import Version

_CALENDAR_FEATURES = ("hour_sine", "hour_cosine", "weekend_score")
_RIDGE = 1e-3
# Partial sums are merged in nondeterministic order. Rounding removes the resulting floating-point noise.
_DECIMALS = 8


class GlobalRecursive(SharedModel):
    """A linear model of the next hour's ``surprise``, trained with Cauchy loss for robustness to outliers.

    Because it is linear, it splits into an exogenous term, computed per hour, and an autoregressive term on three
    lags. The whole horizon therefore takes one array fold per series instead of one table scan per hour.
    """

    name = "global_recursive"
    learns_from_lags = True

    def __init__(self, weights: Mapping[str, float]):
        self.weights = dict(weights)

    @classmethod
    def fit(
        cls,
        examples: DataFrame | None,
        spec: ForecastSpec,
        stopping: EarlyStopping = EarlyStopping(),
    ) -> Self:
        known_inputs = _known_input_exprs(spec)
        weights = dict.fromkeys(("intercept", *LAG_NAMES.values(), *known_inputs), 0.0)
        if examples is None:
            return cls(weights)
        features_df = examples.selectExpr("*", "struct(*) AS feature").select(
            "validates",
            "surprise",
            *LAG_NAMES.values(),
            *to_aliased_columns(**known_inputs),
        )
        weights = stopping.best_of(_iter_irls_fits(features_df, weights), cls.name)
        # The forecast could diverge if the absolute lag coefficients sum to more than 1.
        damping = max(1.0, sum(abs(weights[lag]) for lag in LAG_NAMES.values()))
        return cls(
            weights | {lag: weights[lag] / damping for lag in LAG_NAMES.values()}
        )

    def hourly_formulas(self, spec: ForecastSpec) -> Mapping[str, str]:
        mean = f"{Features(spec).anchor} + scale * next_surprises[step - 1]"
        return {"global_recursive_mean": mean, "global_recursive_sigma": SIGMA}

    def prepare(self, panel: Panel) -> Panel:
        features = Features(panel.spec)
        terms = {"intercept": "1", **_known_input_exprs(panel.spec)}
        exog_expr = " + ".join(
            f"{double(self.weights[name])} * {expr}" for name, expr in terms.items()
        )
        exog_array = panel.each_horizon_hour(
            let("feature", struct_expr(**features.in_advance), exog_expr)
        )
        ar_coefficients = {
            lag: double(self.weights[name]) for lag, name in LAG_NAMES.items()
        }
        return (
            super()
            .prepare(panel)
            .add(
                next_surprises=forecast_autoregression(
                    features.last_surprises, exog_array, ar_coefficients
                )
            )
        )

    def save(self, version: Version) -> None:
        version.manifest[self.name] = self.weights

    @classmethod
    def load(cls, version: Version) -> Self:
        return cls(version.manifest[cls.name])


def _known_input_exprs(spec: ForecastSpec) -> dict[str, str]:
    """Return SQL expressions over the ``feature`` struct, adding the quadratic and interaction terms a profile lacks."""
    exprs = {
        name: f"feature.{name}"
        for name in ("recent_shift", "week_phase", *_CALENDAR_FEATURES)
    }
    for name in Features(spec).scores:
        # asinh keeps the squared term from blowing up when the weather is far outside its historical range.
        score = f"asinh(feature.{name})"
        exprs |= {name: score, f"{name}_squared": f"{score} * {score}"}
        exprs |= {
            f"{name}_by_{other}": f"{score} * feature.{other}"
            for other in _CALENDAR_FEATURES
        }
    return exprs


def _iter_irls_fits(
    df: DataFrame, weights: dict[str, float]
) -> Iterator[tuple[dict[str, float], float]]:
    """Yield the coefficients and validation loss at each step of iteratively reweighted least squares (IRLS).

    Each step downweights the rows that had large residuals in the previous fit.
    """
    _, *feature_cols = weights
    estimator = LinearRegression(
        labelCol="surprise", weightCol="trust", solver="normal", regParam=_RIDGE
    )
    df = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(df)
    while True:
        prediction = " + ".join(
            [
                double(weights["intercept"]),
                *(f"{double(weights[name])} * {name}" for name in feature_cols),
            ]
        )
        weighted_df = df.selectExpr(
            "*", f"1 / (1 + pow(surprise - ({prediction}), 2)) AS trust"
        )
        yield weights, round(
            weighted_df.where("validates").selectExpr("avg(-ln(trust))").first()[0],
            _DECIMALS,
        )
        model = estimator.fit(weighted_df.where("NOT validates"))
        solution = (model.intercept, *model.coefficients)
        weights = {
            name: round(float(weight), _DECIMALS)
            for name, weight in zip(weights, solution)
        }
