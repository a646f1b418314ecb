"""Streaming queries. Each job starts from a fresh checkpoint and runs until it has caught up with its source table."""

from pyspark.sql import DataFrame, SparkSession

from gridweek.storage.workspace import create_unique_folder
from gridweek.streaming.forecasts import RollingForecast
from gridweek.streaming.pages import PageIngest
from gridweek.streaming.readings import (
    CurrentReadings,
    DailyFactor,
    FeedOutages,
    ForecastErrors,
    GreenVolume,
)


def stream_ingest_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest the landed feed pages and return the latest value of each reading."""
    return PageIngest(spark, create_unique_folder(spark, "page-ingest").path).catch_up(
        data_folder
    )


def stream_upsert_readings(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert the latest value of each coded reading, handling out-of-order duplicates and corrections."""
    return CurrentReadings(
        spark, create_unique_folder(spark, "current-readings").path
    ).catch_up(data_folder)


def stream_green_volume(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the green volume and completion time of each hour for which all three sources have arrived."""
    return GreenVolume(
        spark, create_unique_folder(spark, "green-volume").path
    ).catch_up(data_folder)


def stream_daily_factor(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate daily production, emissions and volume-weighted emission factor, with all corrections applied."""
    return DailyFactor(
        spark, create_unique_folder(spark, "daily-factor").path
    ).catch_up(data_folder)


def stream_forecast_errors(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare measured solar and wind production with the latest forecast issued before each hour."""
    return ForecastErrors(
        spark, create_unique_folder(spark, "forecast-errors").path
    ).catch_up(data_folder)


def stream_feed_outages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sessionize each source's deliveries. A gap between two sessions is an outage."""
    return FeedOutages(
        spark, create_unique_folder(spark, "feed-outages").path
    ).catch_up(data_folder)


def stream_rolling_forecast(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forecast each series one week ahead from its latest 28 days."""
    return RollingForecast(
        spark, create_unique_folder(spark, "rolling-forecast").path
    ).catch_up(data_folder)
