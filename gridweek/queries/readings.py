"""Queries on the log of coded readings. Queries with no other input also accept a reading archive folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, nanvl

from gridweek.evaluation.replay import replay_runs
from gridweek.functions import codes
from gridweek.functions.clock import is_in_period
from gridweek.functions.covariates import with_covariates
from gridweek.operators import reading_log
from gridweek.plans.inputs import load_run_weather
from gridweek.plans.run_weather import NEAREST_CELL, Place
from gridweek.queries.defaults import (
    ARCHIVE_LOADS_OVERLAP,
    PERIOD_END,
    PERIOD_START,
    REPLAY_DATES,
)
from gridweek.sources import readings
from gridweek.sources.tables import read_raw_table
from gridweek.storage.reading_archive import READING_DAY, ReadingArchive
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import (
    concurrently,
    create_unique_folder,
    stage,
    write_table,
)


def select_readings(
    spark: SparkSession,
    data_folder: str,
    sources: Sequence[str] = codes.ALL_SOURCES,
    forecast: bool = False,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the hourly readings for the given sources and date range, including all revisions."""
    classification = codes.FORECAST if forecast else codes.MEASURED
    selected = readings.select(
        readings.read_reading_log(spark, data_folder),
        sources,
        classification,
        start,
        end,
    )
    return selected.select(
        "reading_id", "item_id", "source_name", "time", "volume", "emissionfactor"
    )


def source_code_lookup(spark: SparkSession, data_folder: str) -> DataFrame:
    """List each series' type codes with their source names and row counts. A null name means no job reads the code."""
    by_type_code = readings.read_reading_log(spark, data_folder).groupBy(
        "item_id", "type_code"
    )
    return by_type_code.agg(
        codes.source_name("type_code").alias("source_name"), count("*").alias("n_rows")
    )


def assemble_sources(
    spark: SparkSession, data_folder: str, sources: Sequence[str] = codes.ALL_SOURCES
) -> DataFrame:
    """Pivot the latest measurements by source into one row per series and hour."""
    return reading_log.pivot_latest_measurements(
        readings.read_reading_log(spark, data_folder), sources
    )


def runup_window(
    spark: SparkSession, data_folder: str, run_dates: Sequence[date] = REPLAY_DATES
) -> DataFrame:
    """Return each run date's 28-day lookback window as of that morning, excluding later corrections."""
    lookback = reading_log.replay_runup(
        readings.read_reading_log(spark, data_folder), run_dates
    )
    return lookback.select("run_date", *lookback.drop("run_date").columns)


def horizon_window(
    spark: SparkSession, data_folder: str, run_dates: Sequence[date] = REPLAY_DATES
) -> DataFrame:
    """Return the latest solar and wind forecasts for each run date's one-week horizon, as of that morning."""
    horizon = reading_log.replay_horizon(
        readings.read_reading_log(spark, data_folder), run_dates
    )
    return horizon.select("run_date", *horizon.drop("run_date").columns)


def replay_runs_as_known(
    spark: SparkSession, data_folder: str, run_dates: Sequence[date] = REPLAY_DATES
) -> DataFrame:
    """Backtest each run's regression forecast by lead day, with both point-in-time and actual solar and wind values."""
    return replay_runs(readings.read_reading_log(spark, data_folder), run_dates)


def resample_to_hourly(spark: SparkSession, data_folder: str) -> DataFrame:
    """Sum the 15-minute measurements to the hourly frequency used by the models."""
    return reading_log.quarters_to_hours(readings.read_reading_log(spark, data_folder))


def reading_revisions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the version history of every measured hour, from which any past training set can be rebuilt."""
    versions = reading_log.revisions(readings.read_reading_log(spark, data_folder))
    return write_table(versions, create_unique_folder(spark, "revisions") / "versions")


def archive_reading_log(
    spark: SparkSession,
    data_folder: str,
    overlap: tuple[date, date] = ARCHIVE_LOADS_OVERLAP,
) -> DataFrame:
    """Archive the log by day in two overlapping loads. Summarize each day and series, counting second-load inserts."""
    log = read_raw_table(spark, data_folder, "grid_readings")
    archive = ReadingArchive(spark, create_unique_folder(spark, "reading-archive").path)
    archive.add(log.where(is_in_period("landed_at", None, overlap[1])))
    second_load_no = archive.add(log.where(is_in_period("landed_at", overlap[0], None)))
    by_day_and_series = archive.read().groupBy(READING_DAY, "item_id")
    return by_day_and_series.agg(
        count("*").alias("n_readings"),
        count_if(col("load_no") == second_load_no).alias("n_added"),
        F.sum(nanvl("volume", lit(None))).alias("volume_sum"),
        F.max("landed_at").alias("last_landed_at"),
    )


def weather_by_location(
    spark: SparkSession,
    data_folder: str,
    run_dates: Sequence[date] = REPLAY_DATES,
    place: Place | None = None,
) -> DataFrame:
    """Join each run's lookback and horizon with weather from the grid cell nearest the series, or ``place`` if given.

    Invalid weather packs and series with no matching cell are reported.
    """
    log = readings.read_reading_log(spark, data_folder)
    reports = Reports(spark)
    lookback = reading_log.replay_runup(log, run_dates)
    horizon = reading_log.replay_horizon(log, run_dates)
    hourly_inputs = with_covariates(
        lookback.unionByName(horizon, allowMissingColumns=True)
    )
    hourly_inputs, weather = concurrently(
        spark,
        lambda: stage(
            hourly_inputs.select(
                "run_date", "item_id", "time", "emissionfactor", "volume_green"
            ),
            "replayed",
        ),
        lambda: load_run_weather(
            spark, data_folder, run_dates, reports, place or NEAREST_CELL
        ),
    )
    weather.report(hourly_inputs, reports)
    return weather.joined(hourly_inputs)
