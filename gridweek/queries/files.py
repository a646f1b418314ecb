"""Queries on the downloaded energy exports and weather-station files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gridweek.functions.clock import start_of_day
from gridweek.functions.codes import MIX, PRODUCTION_SOURCES
from gridweek.plans import history, restore, training
from gridweek.queries.defaults import SECOND_LOAD_FROM
from gridweek.sources import downloads, energy_csv, stations
from gridweek.sources.energy_csv import FORECAST, HISTORY
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import create_unique_folder


def scan_file_set(spark: SparkSession, data_folder: str) -> DataFrame:
    """Catalog the download folder with each file's type, read status and time range."""
    return energy_csv.build_file_catalog(downloads.energy_files(spark, data_folder))


def restore_downloads(spark: SparkSession, data_folder: str) -> DataFrame:
    """Restore the archived downloads to a folder of plain files, then read back and catalog the energy files."""
    restore_folder = (create_unique_folder(spark, "restored") / "downloads").path
    restore.restore_downloads(spark, data_folder, restore_folder, Reports(spark))
    return restore.read_restored_exports(spark, restore_folder)


def scan_mix_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the electricity mix exports into typed rows. Duplicates are kept and invalid lines are quarantined."""
    lines = energy_csv.read_valid_lines(
        energy_csv.find_files(spark, data_folder, sources=[MIX]), Reports(spark)
    )
    return lines.selectExpr(
        "file_id", "item_id", "time", "volume AS total_volume", "emissionfactor"
    )


def scan_production_csv(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the measured and forecast solar and wind exports. Invalid lines are quarantined."""
    files = energy_csv.find_files(spark, data_folder, sources=PRODUCTION_SOURCES)
    return energy_csv.read_valid_lines(files, Reports(spark)).drop("emissionfactor")


def union_batches(spark: SparkSession, data_folder: str) -> DataFrame:
    """Union each source's yearly history files into a single series, without deduplicating overlaps."""
    lines = energy_csv.read_valid_lines(
        energy_csv.find_files(spark, data_folder, [HISTORY]), Reports(spark)
    )
    return lines.drop("file_id", "kind")


def merge_history(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join the mix, solar, onshore wind and offshore wind history into wide format, without deduplicating."""
    return history.merge_exports(spark, data_folder, HISTORY, Reports(spark))


def merge_forecast_files(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join the downloaded solar, onshore wind and offshore wind forecasts into wide format, keeping overlaps."""
    return history.merge_exports(spark, data_folder, FORECAST, Reports(spark))


def forecast_file_revisions(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute production forecast revisions between downloads, per series, covariate and lead day."""
    return training.compute_forecast_revisions(spark, data_folder, Reports(spark))


def upsert_history_files(
    spark: SparkSession, data_folder: str, second_load_from: date = SECOND_LOAD_FROM
) -> DataFrame:
    """Load the earlier history files into a table, upsert the later ones, and return each row's merge outcome."""
    table = history.HistoryTable(spark, create_unique_folder(spark, "history").path)
    files = energy_csv.find_files(spark, data_folder, [HISTORY])
    is_second_load = col("landed_at") >= start_of_day(second_load_from)
    table.merge_load(files.where(~is_second_load), 1, Reports(spark))
    table.merge_load(files.where(is_second_load), 2, Reports(spark))
    return table.outcome_of(2)


def scan_station_hourly(spark: SparkSession, data_folder: str) -> DataFrame:
    """Parse the station files into hourly temperature rows. Invalid lines are quarantined."""
    return stations.read_lines(
        downloads.station_files(spark, data_folder), Reports(spark)
    )


def hour_ending_to_time(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each station line's raw date and hour-ending value with the parsed timestamp, or null if invalid."""
    lines = stations.split_fields(downloads.station_files(spark, data_folder)).where(
        "file_reason IS NULL"
    )
    return lines.select("file_id", "station_id", "day", "closing_hour", "time")


def tenths_to_degrees(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count lines per station and raw temperature in tenths of a degree, including the value converted to degrees."""
    lines = stations.split_fields(downloads.station_files(spark, data_folder)).where(
        "time IS NOT NULL"
    )
    return lines.groupBy("station_id", "tenths", "air_temperature").agg(
        count("*").alias("n_lines")
    )


def join_observed_weather(spark: SparkSession, data_folder: str) -> DataFrame:
    """Join the latest version of each series' history with the temperatures observed at its station."""
    return training.load_history_with_weather(spark, data_folder, Reports(spark))


def build_training_frame(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build the training dataset: history, weather, covariates and a split that holds out the last week."""
    return training.training_frame(spark, data_folder, Reports(spark))
