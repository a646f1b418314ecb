"""End-to-end queries for the training job and the daily prediction job.

In production the jobs run separately and share a model folder. Here, a query called without
``model_folder`` first trains a model into a new folder and then loads it from there.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from gridweek.models.base import forecast_single_model
from gridweek.models.catalog import CLASSICAL_MODELS
from gridweek.models.forecaster import Forecaster
from gridweek.models.seasonal_naive import SeasonalNaive
from gridweek.operators.panel import PackedSeries, build_panel_at_origin
from gridweek.plans import band_calibration, handover, prediction, training
from gridweek.plans.inputs import RUN_KEYS, DailyInputs, origin
from gridweek.plans.next_week import filter_forecastable
from gridweek.queries.defaults import RUN_DATE
from gridweek.sources.series import announced_hours, measured_hours
from gridweek.storage.bundles import DATASETS, PREDICTION, ForecastArchive
from gridweek.storage.model_store import ModelStore
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import create_unique_folder, stage


def train_forecaster(
    spark: SparkSession, data_folder: str, excluded_model_types: Collection[str] = ()
) -> DataFrame:
    """Train and save an ensemble forecaster on the energy and station files, and return its leaderboard."""
    return training.train(
        spark,
        data_folder,
        create_unique_folder(spark, "model").path,
        Reports(spark),
        excluded_model_types,
    )


def validate_on_holdout(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Return the stored forecaster's predictions and the actuals for the holdout week."""
    training_df = stage(
        training.training_frame(spark, data_folder, Reports(spark)), "training-frame"
    )
    store = ModelStore(spark, model_folder or create_unique_folder(spark, "model").path)
    if model_folder is None:
        training.train_on_frame(training_df, store)
    return training.predict_holdout(training_df, store)


def predict_week_ahead(
    spark: SparkSession,
    data_folder: str,
    run_date: date = RUN_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Publish and return a 168-hour probabilistic forecast for every series with inputs for the run date."""
    model_folder = model_folder or _train_temp_model(spark, data_folder)
    output_folder = create_unique_folder(spark, "forecasts").path
    return prediction.predict(
        spark, data_folder, run_date, model_folder, output_folder, Reports(spark)
    )


def backfill_daily_runs(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Publish a bundle for every run date with landed inputs, then read the bundles back and summarize them."""
    return _summarize_archive(
        ForecastArchive(spark, _run_backfill(spark, data_folder, model_folder))
    )


def score_published_forecasts(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Score the published forecasts of all run dates against actuals, by lead day."""
    return prediction.score_published(
        spark, data_folder, _run_backfill(spark, data_folder, model_folder)
    )


def daily_band_coverage(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Evaluate the daily runs' interval coverage per series and lead day, with and without production forecast error."""
    model_folder = model_folder or _train_temp_model(spark, data_folder)
    return band_calibration.evaluate_band_coverage(
        spark, data_folder, model_folder, Reports(spark)
    )


def write_forecast_bundle(
    spark: SparkSession, data_folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Publish and summarize a seasonal naive fallback bundle, which needs no trained model."""
    hourly_inputs = stage(
        DailyInputs.read(spark, data_folder, [run_date], Reports(spark)).hours(),
        "daily-inputs",
    )
    forecasts = forecast_single_model(
        build_panel_at_origin(hourly_inputs, origin(), RUN_KEYS), SeasonalNaive()
    )
    archive = ForecastArchive(spark, create_unique_folder(spark, "forecasts").path)
    prediction.publish_bundles(archive, {run_date: None}, forecasts, hourly_inputs)
    return _summarize_archive(archive)


def publish_current_forecasts(
    spark: SparkSession, data_folder: str, model_folder: str | None = None
) -> DataFrame:
    """Backfill all run dates, republish the most recent one, and read each hour's latest forecast from the archive."""
    model_folder = model_folder or _train_temp_model(spark, data_folder)
    output_folder = _run_backfill(spark, data_folder, model_folder)
    archive = ForecastArchive(spark, output_folder)
    for latest_date in archive.dates()[-1:]:
        prediction.predict(
            spark, data_folder, latest_date, model_folder, output_folder, Reports(spark)
        )
    return prediction.get_latest_forecasts(archive)


def export_and_reproduce_run(
    spark: SparkSession,
    data_folder: str,
    run_date: date = RUN_DATE,
    model_folder: str | None = None,
) -> DataFrame:
    """Export a run as three flat files per series, and return their rows with the forecast reproduced from them."""
    model_folder = model_folder or _train_temp_model(spark, data_folder)
    output_folder = create_unique_folder(spark, "forecasts").path
    export_folder = create_unique_folder(spark, "exports").path
    prediction.predict(
        spark, data_folder, run_date, model_folder, output_folder, Reports(spark)
    )
    handover.export_run(spark, output_folder, run_date, export_folder)
    return handover.reproduce_run(spark, export_folder, run_date, model_folder)


def model_store(
    spark: SparkSession, data_folder: str, report_folder: str | None = None
) -> DataFrame:
    """Fit, save and reload an ensemble, then forecast one week with it. Report series that cannot be forecast."""
    history = measured_hours(spark, data_folder)
    future_covariates = announced_hours(spark, data_folder)
    series = PackedSeries.with_announced(history, future_covariates).staged()
    store = ModelStore(spark, create_unique_folder(spark, "model").path)
    Forecaster.fit_packed(series, CLASSICAL_MODELS).save(store)
    return (
        Forecaster.load(store)
        .predict(filter_forecastable(series.whole(), Reports(spark, report_folder)))
        .drop("actual")
    )


def _train_temp_model(spark: SparkSession, data_folder: str) -> str:
    model_folder = create_unique_folder(spark, "model").path
    training.train(spark, data_folder, model_folder, Reports(spark))
    return model_folder


def _run_backfill(
    spark: SparkSession, data_folder: str, model_folder: str | None
) -> str:
    output_folder = create_unique_folder(spark, "forecasts").path
    prediction.backfill(
        spark,
        data_folder,
        model_folder or _train_temp_model(spark, data_folder),
        output_folder,
    )
    return output_folder


def _summarize_archive(archive: ForecastArchive) -> DataFrame:
    """Return the row count, time range and total green volume per forecast date, dataset and series."""
    datasets = (
        archive.read(name).select(
            "forecast_date",
            lit(name).alias("dataset"),
            "item_id",
            "time",
            lit(None).alias("volume_green") if name == PREDICTION else "volume_green",
        )
        for name in DATASETS
    )
    return (
        reduce(DataFrame.unionByName, datasets)
        .groupBy("forecast_date", "dataset", "item_id")
        .agg(
            count("*").alias("n_rows"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.sum("volume_green").alias("green_sum"),
        )
    )
