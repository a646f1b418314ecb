"""Queries on landed API pages and weather packs, from parsing to building the inputs of a daily run."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridweek.functions.codes import FORECAST, MEASURED, MIX, PRODUCTION_SOURCES
from gridweek.plans.inputs import (
    DailyInputs,
    LandedFeed,
    is_requested,
    read_landed_pages,
    read_model_temperatures,
)
from gridweek.queries.defaults import RUN_DATE
from gridweek.settings import MEASURES, PRODUCTION_VOLUMES
from gridweek.sources import pages, weather
from gridweek.sources.tables import read_table, spread
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import stage


def flatten_mix_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flatten valid mix pages to one row per parseable member. Invalid pages and members are quarantined."""
    return _read_page_members(spark, data_folder, [MIX]).selectExpr(
        "page_id",
        "member_no",
        "item_id",
        "run_date",
        "classification",
        "time",
        "volume AS total_volume",
        "emissionfactor",
    )


def flatten_production_pages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flatten valid solar and wind pages to one row per parseable member. Invalid pages and members are quarantined."""
    return _read_page_members(spark, data_folder, PRODUCTION_SOURCES).select(
        "page_id",
        "member_no",
        "item_id",
        "source_name",
        "run_date",
        "classification",
        "time",
        "volume",
    )


def page_manifest(spark: SparkSession, data_folder: str) -> DataFrame:
    """List each request's expected pages and whether they landed, to identify the pages to refetch."""
    decoded_pages = pages.decode(spread(read_landed_pages(spark, data_folder)))
    return pages.manifest(stage(decoded_pages.drop("members"), "page-states"))


def canonical_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Summarize the UTC offsets in each feed's timestamps. Parsing drops offsets, so a nonzero one shifts a series."""
    return pages.summarize_utc_offsets(
        pages.decode(spread(read_landed_pages(spark, data_folder)))
    )


def retrieve_runup(
    spark: SparkSession, data_folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 28 days of measurements before ``run_date`` for series with no missing pages."""
    hourly_df = _read_feed_hours(spark, data_folder, run_date, MEASURED)
    return hourly_df.select(
        "item_id", "time", "total_volume", "emissionfactor", *PRODUCTION_VOLUMES
    )


def retrieve_production_forecast(
    spark: SparkSession, data_folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 7-day solar and wind forecast starting on ``run_date`` for series with no missing pages."""
    return _read_feed_hours(spark, data_folder, run_date, FORECAST).select(
        "item_id", "time", *PRODUCTION_VOLUMES
    )


def expand_packed_series(spark: SparkSession, data_folder: str) -> DataFrame:
    """Explode valid weather packs into timestamped rows. Invalid packs are quarantined."""
    packs = read_table(spark, data_folder, "weather_packs")
    Reports(spark).write(rejected_packs=weather.rejected(packs))
    readings = weather.explode_packs(weather.accepted(spread(packs)))
    return readings.select(
        "pack_id", "time", "item_id", "model_name", "variable_name", "reading"
    )


def weather_window(
    spark: SparkSession,
    data_folder: str,
    run_date: date = RUN_DATE,
    model: str = weather.DEFAULT_MODEL,
    variable: str = weather.DEFAULT_VARIABLE,
) -> DataFrame:
    """Return each series' hourly weather model temperature from 28 days before ``run_date`` to 10 days after it."""
    return read_model_temperatures(
        spark, data_folder, [run_date], Reports(spark), model, variable
    ).drop("run_date")


def join_forecast_weather(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join each run date's hourly feed rows with the weather model temperatures issued on that date."""
    hourly_df = DailyInputs.read(spark, data_folder, None, Reports(spark)).hours()
    return hourly_df.select("run_date", "item_id", "time", "dataset", "air_temperature")


def build_prediction_inputs(
    spark: SparkSession, data_folder: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build a daily run's inputs: the lookback window and the forecast week's known covariates, both with weather."""
    hourly_df = DailyInputs.read(spark, data_folder, [run_date], Reports(spark)).hours()
    return hourly_df.select(
        "item_id",
        "time",
        "dataset",
        *MEASURES,
        "weekend",
        "volume_wind",
        "volume_green"
    )


def run_readiness(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report input completeness per series and run date, and whether there is enough data to forecast."""
    inputs = DailyInputs.read(spark, data_folder, None, Reports(spark))
    return inputs.readiness(inputs.feed.hours()).drop("reason")


def _read_page_members(
    spark: SparkSession, data_folder: str, sources: Sequence[str]
) -> DataFrame:
    landed_pages = read_landed_pages(spark, data_folder).where(
        col("source_name").isin(*sources)
    )
    return pages.read_valid_members(spread(landed_pages), Reports(spark))


def _read_feed_hours(
    spark: SparkSession, data_folder: str, run_date: date, classification: int
) -> DataFrame:
    landed_pages = read_landed_pages(spark, data_folder, [run_date]).where(
        is_requested([classification])
    )
    return LandedFeed.read(landed_pages, Reports(spark)).hours()
