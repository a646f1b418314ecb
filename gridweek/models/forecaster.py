"""A trained, weighted ensemble of models that can be saved, loaded and applied to any series."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, explode, lit

from gridweek.evaluation import blending, scores
from gridweek.functions.columns import double
from gridweek.models import regression
from gridweek.models.base import (
    Model,
    forecast,
    unpivot_forecasts,
    with_weighted_ensemble,
)
from gridweek.models.catalog import DEFAULT_CANDIDATES, MODEL_TYPES, prepare_models
from gridweek.models.covariate_errors import CovariateErrors, widened
from gridweek.models.features import learn_slopes
from gridweek.models.shared import SharedModel, EarlyStopping
from gridweek.operators.panel import PackedSeries, Panel
from gridweek.settings import MIN_HISTORY, WEEK_AHEAD, ForecastSpec
from gridweek.storage.model_store import ModelStore, load_forecast_spec
from gridweek.storage.workspace import concurrently, stage

ENSEMBLE = "ensemble"
COVARIATE_VARIANCE = "covariate_variance"

_KIND = "forecaster"
_LEADERBOARD = "leaderboard"
_SCORE_DECIMALS = 13
_USES_COEFFICIENTS = {"regression", "recursive"}


@dataclass(frozen=True)
class Forecaster:
    """A forecast spec with its fitted models, ensemble weights and validation leaderboard.

    Shared models are trained once on the full history, as are the ``by_series`` tables: the regression
    ``coefficients`` and the profile ``slopes`` of the shared models, each only if the ensemble needs it.
    The other models are stateless and use whatever recent history they are given.
    ``covariate_errors`` describes the errors of the forecasts that replace measured covariates at inference time.
    """

    spec: ForecastSpec
    models: Sequence[Model]
    weights: Mapping[str, float]
    by_series: Mapping[str, DataFrame]
    leaderboard: DataFrame
    covariate_errors: CovariateErrors = field(default_factory=CovariateErrors)

    @classmethod
    def fit(
        cls,
        hours: DataFrame,
        candidates: Sequence[str] = DEFAULT_CANDIDATES,
        spec: ForecastSpec = WEEK_AHEAD,
        stopping: EarlyStopping = EarlyStopping(),
    ) -> Self:
        """Fit the candidates with each series' last horizon held out, then fit the ensemble weights on the holdout."""
        return cls.fit_packed(
            PackedSeries.of(hours, spec).staged(), candidates, stopping
        )

    @classmethod
    def fit_packed(
        cls,
        series: PackedSeries,
        candidates: Sequence[str],
        stopping: EarlyStopping = EarlyStopping(),
    ) -> Self:
        """Like ``fit``, but for already packed series. Uses their history up to the forecast origin."""
        panel, models = prepare_models(candidates, series.held_out(), stopping)
        validation = stage(forecast(panel, models), "validation")
        weights = blending.fit_ensemble_weights(validation, candidates)
        models, by_series = [model for model in models if weights[model.name]], {}
        if any(model.name in _USES_COEFFICIENTS for model in models):
            by_series["coefficients"] = regression.fit(series.whole())
        if any(isinstance(model, SharedModel) for model in models):
            by_series["slopes"] = learn_slopes(series.whole())
        return cls(
            series.spec,
            models,
            weights,
            by_series,
            _build_leaderboard(validation, weights),
        )

    def predict(self, panel: Panel) -> DataFrame:
        """Return the ensemble ``mean`` and deciles for each horizon hour, including for series unseen in training."""
        return self.predict_with_variance(panel).drop(COVARIATE_VARIANCE)

    def predict_from_forecasts(self, panel: Panel) -> DataFrame:
        """Like ``predict``, but for covariates that are forecasts. Widens the intervals to account for their errors."""
        return widened(self.predict_with_variance(panel), COVARIATE_VARIANCE).drop(
            COVARIATE_VARIANCE
        )

    def predict_with_variance(self, panel: Panel) -> DataFrame:
        """Like ``predict``, but include the ``covariate_variance`` that forecast covariates would add to each hour."""
        if panel.spec != self.spec:
            raise ValueError(
                f"The forecaster was fitted for {self.spec}, but the panel is cut for {panel.spec}"
            )
        if "coefficients" in self.by_series:
            panel = regression.with_stored_fit(panel, self.by_series["coefficients"])
        if "slopes" in self.by_series:
            panel = panel.joined(self.by_series["slopes"])
        variance = {
            COVARIATE_VARIANCE: self.covariate_errors.variance(self._responses())
        }
        ensemble_df = with_weighted_ensemble(
            forecast(panel, self.models, **variance), self.weights, ENSEMBLE
        )
        return ensemble_df.select(
            *panel.keys, "time", "step", "actual", f"{ENSEMBLE}.*", COVARIATE_VARIANCE
        )

    def save(self, store: ModelStore) -> None:
        with store.saving(_KIND, self.spec) as version:
            version.manifest["weights"] = dict(self.weights)
            version.manifest["covariate_errors"] = dict(self.covariate_errors.growth)
            tables = {**self.by_series, _LEADERBOARD: self.leaderboard}
            concurrently(
                version.folder.spark,
                *(
                    partial(version.write_table, name, df)
                    for name, df in tables.items()
                ),
                *(
                    partial(model.save, version)
                    for model in self.models
                    if isinstance(model, SharedModel)
                ),
            )

    @classmethod
    def load(cls, store: ModelStore) -> Self:
        """Load the latest complete forecaster from the store, along with the spec it was fitted for."""
        version = store.open(_KIND)
        weights = version.manifest["weights"]
        model_classes = [
            MODEL_TYPES[name] for name, weight in weights.items() if weight
        ]
        models = [
            (
                model_cls.load(version)
                if issubclass(model_cls, SharedModel)
                else model_cls()
            )
            for model_cls in model_classes
        ]
        by_series = {
            name: version.read_table(name)
            for name in version.manifest["tables"]
            if name != _LEADERBOARD
        }
        errors = CovariateErrors(version.manifest.get("covariate_errors", {}))
        return cls(
            load_forecast_spec(version),
            models,
            weights,
            by_series,
            version.read_table(_LEADERBOARD),
            errors,
        )

    def _responses(self) -> dict[str, str]:
        """Return SQL expressions for the change in the ensemble forecast per unit of each known covariate.

        Short series fall back to repeating their last value, so their sensitivity is zero.
        """
        model_sensitivities = [
            (double(self.weights[model.name]), model.responses)
            for model in self.models
            if model.responses
        ]

        def sensitivity_expr(index: int) -> str:
            weighted_sum = (
                " + ".join(
                    f"{weight} * {sensitivities}[{index}]"
                    for weight, sensitivities in model_sensitivities
                )
                or "0D"
            )
            return f"IF(n_hours >= {MIN_HISTORY}, {weighted_sum}, 0)"

        return {
            name: sensitivity_expr(index)
            for index, name in enumerate(self.spec.internal.known_covariates)
        }


def load_leaderboard(store: ModelStore) -> DataFrame:
    """Load the stored forecaster's leaderboard without loading its models."""
    return store.open(_KIND).read_table(_LEADERBOARD)


def _build_leaderboard(
    validation: DataFrame, weights: Mapping[str, float]
) -> DataFrame:
    """Return one row per candidate and one for the ensemble, even if there is no validation data."""
    model_weights = {**weights, ENSEMBLE: None}
    exploded_weights = explode(
        create_map(*(lit(value) for entry in model_weights.items() for value in entry))
    )
    models_df = validation.sparkSession.range(1, numPartitions=1).select(
        exploded_weights.alias("model_name", "weight")
    )
    scores_df = scores.score_pooled(
        unpivot_forecasts(
            with_weighted_ensemble(validation, weights, ENSEMBLE), list(model_weights)
        )
    )
    # Round off floating-point noise from the summation order, so a single-model ensemble ties with that model.
    scores_df = scores_df.withColumns(
        {metric: F.round(metric, _SCORE_DECIMALS) for metric in ("mae", "wql")}
    )
    leaderboard_df = models_df.join(scores_df, "model_name", "left").fillna(
        0, ["n_series", "n_scored"]
    )
    return scores.ranked(leaderboard_df).select(*scores.LEADERBOARD_COLUMNS, "weight")
