"""Data profiling and data quality queries to run before training."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridweek.evaluation import insights
from gridweek.operators import feed_quality, profiles
from gridweek.operators.panel import whole
from gridweek.plans.history import deduplicate_lines
from gridweek.plans.inputs import read_model_temperatures
from gridweek.queries.defaults import RUN_DATE
from gridweek.settings import WITHOUT_COVARIATES
from gridweek.sources import downloads, energy_csv, stations
from gridweek.sources.readings import read_reading_log
from gridweek.sources.series import measured_hours
from gridweek.storage.reports import Reports


def gap_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """List each range of consecutive hours in which a measured source has no volume, before imputation."""
    return feed_quality.gaps(read_reading_log(spark, data_folder))


def approx_feed_coverage(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return approximate distinct counts of the feed's series and readings per day and source."""
    return feed_quality.daily_coverage(read_reading_log(spark, data_folder))


def production_forecast_accuracy(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute error metrics by lead day for the solar and wind forecasts used as covariates."""
    return feed_quality.production_forecast_errors(read_reading_log(spark, data_folder))


def reconcile_files_with_feed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reconcile the history files used for training with the feed used for prediction."""
    lines = energy_csv.read_valid_lines(
        energy_csv.find_files(spark, data_folder, [energy_csv.HISTORY]), Reports(spark)
    )
    return feed_quality.reconcile(
        deduplicate_lines(lines), read_reading_log(spark, data_folder)
    )


def weather_source_skew(
    spark: SparkSession, data_folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the skew between weather-model temperatures (prediction) and station temperatures (training)."""
    reports = Reports(spark)
    lines = stations.read_lines(downloads.station_files(spark, data_folder), reports)
    return feed_quality.compare_temperature_sources(
        read_model_temperatures(spark, data_folder, [run_date], reports),
        downloads.read_series_stations(spark, data_folder),
        stations.get_latest_temperatures(lines),
    )


def emission_totals(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate production, emissions, volume-weighted factor and green share per series, by day and by month."""
    return profiles.emission_totals(measured_hours(spark, data_folder))


def approx_factor_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate emission factor quantiles per hour of the week, across all series."""
    return profiles.hour_of_week_quantiles(measured_hours(spark, data_folder))


def approx_lookback_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute approximate low, middle and high emission factor quantiles per series and day over the prior 28 days."""
    return profiles.rolling_runup_quantiles(measured_hours(spark, data_folder))


def covariate_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure distribution drift between each series' last 28 days and the earlier history a model would train on."""
    return profiles.compute_drift(measured_hours(spark, data_folder))


def seasonal_autocorrelation(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each series' autocorrelation at every lag up to a week, to help choose seasonal periods and lags."""
    return profiles.compute_autocorrelation(
        whole(measured_hours(spark, data_folder), WITHOUT_COVARIATES)
    )


def flag_factor_outliers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return measured emission factors that are outliers after regressing on production, weekend and temperature."""
    return insights.detect_outliers(whole(measured_hours(spark, data_folder)))
