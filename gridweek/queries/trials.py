"""Queries that train a forecaster, save it, and test the reloaded model on the last horizon of each series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridweek.plans.trial import Trial
from gridweek.settings import PRODUCTION_VOLUMES, RUNUP, ForecastSpec
from gridweek.sources.series import measured_hours
from gridweek.storage.workspace import concurrently, create_unique_folder

PRODUCTION_TWO_DAYS_AHEAD = ForecastSpec(
    "total_volume", 48, ("air_temperature", "weekend")
)


def train_custom_forecaster(
    spark: SparkSession,
    data_folder: str,
    spec: ForecastSpec = PRODUCTION_TWO_DAYS_AHEAD,
    model_folder: str | None = None,
) -> DataFrame:
    """Train an ensemble of the default models for any target, horizon and covariates, and return its forecast.

    The default spec forecasts total production two days ahead.
    """
    trial = Trial.of(measured_hours(spark, data_folder), spec)
    model_folder = model_folder or create_unique_folder(spark, "model").path
    trial.train(model_folder)
    return trial.forecast(model_folder)


def forecast_with_past_covariates(
    spark: SparkSession,
    data_folder: str,
    past_covariates: Sequence[str] = (
        "total_volume",
        *PRODUCTION_VOLUMES,
        "volume_wind",
    ),
) -> DataFrame:
    """Forecast the emission factor's last week, adding total and per-source production lagged by one week."""
    return train_custom_forecaster(
        spark, data_folder, ForecastSpec(past_covariates=tuple(past_covariates))
    )


def forecast_from_long_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast the last week from a 28-day lookback window, using a model trained on the full history.

    ``runup_only_mean`` is the baseline forecast from a model trained on the lookback window only.
    """
    full_history_trial = Trial.of(measured_hours(spark, data_folder))
    lookback_trial = full_history_trial.from_last(RUNUP)

    def train_and_forecast(training_trial: Trial) -> DataFrame:
        model_folder = create_unique_folder(spark, "model").path
        training_trial.train(model_folder, ["direct"])
        return lookback_trial.forecast(model_folder)

    full_history_df, lookback_only_df = concurrently(
        spark,
        lambda: train_and_forecast(full_history_trial),
        lambda: train_and_forecast(lookback_trial),
    )
    baseline_df = lookback_only_df.selectExpr(
        "item_id", "time", "mean AS runup_only_mean"
    )
    return full_history_df.join(baseline_df.hint("merge"), ["item_id", "time"])
