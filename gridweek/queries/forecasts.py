"""Queries that fit models to the input series and generate forecasts."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_date

from gridweek.evaluation import insights
from gridweek.functions.clock import add_hours
from gridweek.models import (
    empirical,
    pooled,
    quantile_regression,
    regression,
    smoothing,
)
from gridweek.models.arima import Arima
from gridweek.models.base import (
    FORECAST_COLUMNS,
    forecast,
    forecast_single_model,
    unpivot_forecasts,
)
from gridweek.models.catalog import CLASSICAL_MODELS, prepare_models
from gridweek.models.direct import Direct
from gridweek.models.global_recursive import GlobalRecursive
from gridweek.models.neural import Neural
from gridweek.models.recursive import Recursive
from gridweek.models.running_regression import IncrementalRegression
from gridweek.models.seasonal_naive import SeasonalNaive
from gridweek.models.shared import SharedModel
from gridweek.models.theta import Theta
from gridweek.operators.panel import Panel, build_forecast_panel, held_out, whole
from gridweek.plans.next_week import build_horizon_covariates, filter_forecastable
from gridweek.queries.defaults import MODEL_UPDATE_DAYS
from gridweek.settings import DECILES, HORIZON, TARGET, WITHOUT_COVARIATES
from gridweek.sources.series import announced_hours, measured_hours
from gridweek.storage.model_store import ModelStore
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import concurrently, create_unique_folder, stage

_STEP_COLUMNS = ("item_id", "time", "step")


def forecast_seasonal_naive(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week with the seasonal naive baseline, which repeats each series' last day."""
    return forecast_single_model(
        _load_target_panel(spark, data_folder), SeasonalNaive()
    ).select(*_STEP_COLUMNS, "mean", "sigma")


def forecast_ets(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week with seasonal exponential smoothing, including the parameters selected for each series."""
    forecasts = forecast_single_model(
        _load_target_panel(spark, data_folder), smoothing.ExponentialSmoothing()
    )
    return forecasts.select(*_STEP_COLUMNS, "mean", "sigma", "alpha", "gamma")


def forecast_theta(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week with the Theta method: smoothed level, half the linear trend and daily seasonality."""
    return forecast_single_model(
        _load_target_panel(spark, data_folder), Theta()
    ).select(*_STEP_COLUMNS, "mean", "sigma")


def forecast_arima(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week with seasonal ARIMA, including deciles, the selected ``orders`` and a ``converged`` flag."""
    forecasts = forecast_single_model(_load_target_panel(spark, data_folder), Arima())
    return forecasts.select(
        *_STEP_COLUMNS, "mean", "sigma", *DECILES, "orders", "converged"
    )


def forecast_empirical(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week from the empirical deciles per hour of day over the last 28 days; assumes no distribution."""
    return empirical.forecast_by_hour_of_day(measured_hours(spark, data_folder))


def fit_covariate_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Regress each series on green production, weekend and temperature, then save and reload the parameters."""
    return _round_trip_parameters(
        "regression", regression.fit(whole(measured_hours(spark, data_folder)))
    )


def update_model_daily(
    spark: SparkSession,
    data_folder: str,
    batch_start_dates: Sequence[date] = MODEL_UPDATE_DAYS,
) -> DataFrame:
    """Update a stored regression in batches split at the given dates, and return the parameters after each batch."""
    model = IncrementalRegression(
        spark, create_unique_folder(spark, "regression-model").path
    )
    snapshots = []
    for load_no, period in enumerate(
        pairwise([None, *sorted(batch_start_dates), None]), 1
    ):
        parameters = model.update(
            measured_hours(spark, data_folder, *period), Reports(spark)
        )
        snapshots.append(parameters.select(lit(load_no).alias("load_no"), "*"))
    return reduce(DataFrame.union, snapshots)


def fit_pooled_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit covariate effects pooled across series, so short series get a model too, then save and reload them."""
    return _round_trip_parameters(
        "pooled_regression", pooled.fit(measured_hours(spark, data_folder))
    )


def fit_quantile_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Regress the lower, middle and upper quantiles of each series' emission factor on the covariates."""
    fits = stage(
        quantile_regression.fit(whole(measured_hours(spark, data_folder))),
        "quantile-fits",
    )
    unconverged = fits.where("NOT converged").selectExpr(
        "item_id", "level_pct", "'iteration limit reached' AS reason"
    )
    Reports(spark).write(unfinished_fits=unconverged)
    return fits.drop("converged")


def tune_smoothing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Search the full parameter range for each series' best smoothing parameters."""
    return smoothing.tune_smoothing_params(_load_target_panel(spark, data_folder))


def forecast_regression(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week with each series' stored regression, and report series without future covariates."""
    history = measured_hours(spark, data_folder)
    future_covariates = announced_hours(spark, data_folder)
    parameters, horizon = concurrently(
        spark,
        lambda: fit_covariate_regression(spark, data_folder),
        lambda: build_horizon_covariates(history, future_covariates, Reports(spark)),
    )
    return regression.apply(parameters, horizon)


def forecast_recursive(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week with the regression, corrected by a recursive autoregressive forecast of its residuals."""
    return forecast_single_model(
        _load_covariate_panel(spark, data_folder).where("covered"), Recursive()
    ).select(*_STEP_COLUMNS, "mean", "sigma")


def forecast_direct(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return actuals and forecasts for each series' holdout week, using boosted trees trained on all earlier hours."""
    return _forecast_holdout_week(Direct, measured_hours(spark, data_folder))


def forecast_global_recursive(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return actuals and forecasts for each series' holdout week, applying a global one-step model recursively."""
    return _forecast_holdout_week(GlobalRecursive, measured_hours(spark, data_folder))


def forecast_neural(
    spark: SparkSession, data_folder: str, report_folder: str | None = None
) -> DataFrame:
    """Forecast one week of deciles with a global neural network, and report series without future covariates."""
    panel = _load_covariate_panel(spark, data_folder).staged("announced")
    forecastable = filter_forecastable(panel, Reports(spark, report_folder))
    _, model = _train_and_reload(Neural, panel)
    return forecast_single_model(forecastable, model).select(
        *_STEP_COLUMNS, *FORECAST_COLUMNS
    )


def quantile_bands(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast one week with nine deciles from each classical model. Two of the models require future covariates."""
    panel, models = prepare_models(
        CLASSICAL_MODELS, _load_covariate_panel(spark, data_folder)
    )
    is_univariate = col("model_name").isin(
        [model.name for model in models if not model.needs_covariates]
    )
    bands = unpivot_forecasts(forecast(panel, models), CLASSICAL_MODELS).where(
        col("covered") | is_univariate
    )
    return bands.select("item_id", "model_name", "time", *FORECAST_COLUMNS)


def forecast_date_label(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the date and time range of each series' next forecast. An early date indicates a stale series."""
    by_series = measured_hours(spark, data_folder).groupBy("item_id")
    origins = by_series.agg(
        F.max("time").alias("origin"), count(TARGET).alias("n_known")
    ).where("n_known > 0")
    first_time = add_hours("origin", 1)
    last_time = add_hours("origin", HORIZON)
    forecast_date = to_date(first_time).alias("forecast_date")
    return origins.select(
        "item_id",
        forecast_date,
        first_time.alias("first_time"),
        last_time.alias("last_time"),
    )


def explain_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Decompose each day of the regression forecast into a baseline and per-covariate contributions."""
    return insights.explain(_load_covariate_panel(spark, data_folder))


def cleanest_forecast_window(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find the lowest-emission three-hour window of each forecast day, for scheduling flexible demand."""
    panel = _load_covariate_panel(spark, data_folder).where("covered")
    return insights.find_lowest_emission_windows(
        forecast_single_model(panel, regression.Regression())
    )


def _load_target_panel(spark: SparkSession, data_folder: str) -> Panel:
    return whole(measured_hours(spark, data_folder), WITHOUT_COVARIATES)


def _load_covariate_panel(spark: SparkSession, data_folder: str) -> Panel:
    return build_forecast_panel(
        measured_hours(spark, data_folder), announced_hours(spark, data_folder)
    )


def _create_model_store(spark: SparkSession, model_name: str) -> ModelStore:
    return ModelStore(spark, create_unique_folder(spark, f"{model_name}-model").path)


def _round_trip_parameters(model_name: str, parameters: DataFrame) -> DataFrame:
    store = _create_model_store(parameters.sparkSession, model_name)
    store.save_table(model_name, parameters)
    return store.load_table(model_name)


def _train_and_reload(
    model_cls: type[SharedModel], panel: Panel
) -> tuple[Panel, SharedModel]:
    """Train and save a shared model on the panel's history. Return the prepared panel and the reloaded model."""
    store = _create_model_store(panel.rows.sparkSession, model_cls.name)
    panel, (model,) = prepare_models([model_cls.name], panel)
    with store.saving(model_cls.name) as version:
        model.save(version)
    return panel, model_cls.load(store.open(model_cls.name))


def _forecast_holdout_week(
    model_cls: type[SharedModel], history: DataFrame
) -> DataFrame:
    return forecast_single_model(
        *_train_and_reload(model_cls, held_out(history))
    ).select(*_STEP_COLUMNS, "actual", "mean")
