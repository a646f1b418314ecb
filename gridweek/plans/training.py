"""Training job that fits and saves a forecaster from a folder of energy and weather station files."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridweek.functions.codes import ALL_SOURCES
from gridweek.functions.covariates import with_covariates
from gridweek.models.catalog import DEFAULT_CANDIDATES, without
from gridweek.models.covariate_errors import CovariateErrors
from gridweek.models.forecaster import Forecaster, load_leaderboard
from gridweek.operators import forecast_issues
from gridweek.operators.align import join_station_weather, pivot_sources
from gridweek.operators.panel import build_panel_at_origin
from gridweek.operators.timeline import TRAIN, with_holdout_split
from gridweek.settings import WEEK_AHEAD, ForecastSpec
from gridweek.sources import downloads, energy_csv, stations
from gridweek.storage.model_store import ModelStore
from gridweek.storage.paths import Location
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import concurrently

logger = logging.getLogger(__name__)


def load_history_with_weather(
    spark: SparkSession, training_folder: str, reports: Reports
) -> DataFrame:
    """Return one row per series and hour with the four sources and the temperature at the series' station."""
    Location(spark, training_folder).require_folder("training")
    energy_lines, station_lines = concurrently(
        spark,
        lambda: energy_csv.read_valid_lines(
            energy_csv.find_files(spark, training_folder, [energy_csv.HISTORY]), reports
        ),
        lambda: stations.read_lines(
            downloads.station_files(spark, training_folder), reports
        ),
    )
    return join_station_weather(
        pivot_sources(energy_lines, ALL_SOURCES, order=["file_id"]),
        downloads.read_series_stations(spark, training_folder),
        stations.get_latest_temperatures(station_lines),
    )


def training_frame(
    spark: SparkSession, training_folder: str, reports: Reports
) -> DataFrame:
    """Return the history with covariates and a ``split`` column that holds out each series' last 168 rows."""
    return with_holdout_split(
        with_covariates(load_history_with_weather(spark, training_folder, reports))
    ).drop("rows_from_end")


def compute_forecast_revisions(
    spark: SparkSession, training_folder: str, reports: Reports
) -> DataFrame:
    """Compute how much each downloaded production forecast differs from the latest download for the same hours."""
    files = energy_csv.find_files(spark, training_folder, [energy_csv.FORECAST])
    lines = energy_csv.read_valid_lines(files, reports, "rejected_forecast_lines")
    return forecast_issues.compute_revisions(forecast_issues.issues_from_exports(lines))


def train(
    spark: SparkSession,
    training_folder: str,
    model_folder: str,
    reports: Reports,
    excluded_model_types: Collection[str] = (),
    candidates: Sequence[str] = DEFAULT_CANDIDATES,
    spec: ForecastSpec = WEEK_AHEAD,
) -> DataFrame:
    """Train on the files in ``training_folder``, save the forecaster, and return its leaderboard.

    Covariate errors are estimated from overlapping production forecast downloads and determine how much
    the daily job widens its prediction intervals.
    """
    candidates = without(candidates, excluded_model_types)
    store = ModelStore(spark, model_folder)
    forecaster, covariate_errors = concurrently(
        spark,
        lambda: _fit_forecaster(
            training_frame(spark, training_folder, reports), candidates, spec
        ),
        lambda: _estimate_covariate_errors(spark, training_folder, reports),
    )
    if not covariate_errors.growth:
        logger.warning(
            "Too few production forecasts overlap in %s; calibrate the bands on the log",
            training_folder,
        )
    replace(forecaster, covariate_errors=covariate_errors).save(store)
    return load_leaderboard(store)


def train_on_frame(
    df: DataFrame,
    store: ModelStore,
    candidates: Sequence[str] = DEFAULT_CANDIDATES,
    spec: ForecastSpec = WEEK_AHEAD,
) -> None:
    """Fit and save a forecaster. Test rows are dropped first to prevent data leakage."""
    _fit_forecaster(df, candidates, spec).save(store)


def predict_holdout(df: DataFrame, store: ModelStore) -> DataFrame:
    """Forecast the hours after each series' training rows with the saved model, including the actuals."""
    last_train_hour = F.max(when(col("split") == TRAIN, col("time")))
    forecaster = Forecaster.load(store)
    return forecaster.predict(
        build_panel_at_origin(df, last_train_hour, spec=forecaster.spec)
    ).drop("step")


def _fit_forecaster(
    df: DataFrame, candidates: Sequence[str], spec: ForecastSpec
) -> Forecaster:
    return Forecaster.fit(df.where(col("split") == TRAIN), candidates, spec)


def _estimate_covariate_errors(
    spark: SparkSession, training_folder: str, reports: Reports
) -> CovariateErrors:
    """Estimate covariate errors. A plain file folder may have no production forecasts, giving an empty estimate."""
    try:
        revisions = compute_forecast_revisions(spark, training_folder, reports)
    except FileNotFoundError:
        return CovariateErrors()
    return CovariateErrors.fit(revisions)
