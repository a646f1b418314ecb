"""Holdout run on observed series: train without the last horizon, then save and load the model to forecast it."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from gridweek.models.catalog import DEFAULT_CANDIDATES
from gridweek.models.forecaster import Forecaster
from gridweek.operators.panel import PackedSeries
from gridweek.settings import WEEK_AHEAD, ForecastSpec
from gridweek.storage.model_store import ModelStore


@dataclass(frozen=True)
class Trial:
    """Series with the forecast origin one horizon before their end. Training never reads targets after the origin."""

    series: PackedSeries

    @classmethod
    def of(cls, hourly_df: DataFrame, spec: ForecastSpec = WEEK_AHEAD) -> Self:
        return cls(PackedSeries.of(hourly_df, spec).staged().earlier(spec.horizon))

    def from_last(self, num_hours: int) -> "Trial":
        """Return a copy of the trial with each series' history truncated to its last ``num_hours`` hours."""
        return Trial(self.series.last(num_hours))

    def train(
        self, model_folder: str, candidates: Sequence[str] = DEFAULT_CANDIDATES
    ) -> None:
        Forecaster.fit_packed(self.series, candidates).save(self._store(model_folder))

    def forecast(self, model_folder: str) -> DataFrame:
        """Forecast the last horizon of every fittable series with the saved model, including the actuals."""
        return Forecaster.load(self._store(model_folder)).predict(
            self.series.whole().fittable()
        )

    def _store(self, model_folder: str) -> ModelStore:
        return ModelStore(self.series.rows.sparkSession, model_folder)
