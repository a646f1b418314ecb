"""Queries that prepare the raw time series for forecasting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import hour, lit, weekday

from gridweek.functions.clock import is_weekend
from gridweek.operators.time_blocks import TimeBlocks
from gridweek.operators.timeline import with_holdout_split
from gridweek.plans.next_week import build_horizon_covariates
from gridweek.settings import (
    HORIZON,
    MEASURES,
    PRODUCTION_VOLUMES,
    SEASONAL_PERIOD,
    TARGET,
)
from gridweek.sources.series import (
    announced_hours,
    deduplicate_hours_with_audit,
    measured_hours,
    get_superseded_rows,
)
from gridweek.sources.tables import read_table
from gridweek.storage.reports import Reports
from gridweek.storage.workspace import stage

_LAGS = {f"lag_{lag}": lag for lag in (1, SEASONAL_PERIOD, HORIZON)}
_COVARIATES = ("volume_green", "air_temperature")


def to_series_frame(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate to one row per series and hour, flagging conflicts and reporting the superseded rows."""
    raw_df = read_table(spark, data_folder, "series_hours")
    hourly_df = stage(deduplicate_hours_with_audit(raw_df), "series-frame")
    Reports(spark).write(overruled_rows=get_superseded_rows(raw_df, hourly_df))
    return hourly_df.drop("row_id")


def weekend_flag(spark: SparkSession, data_folder: str) -> DataFrame:
    """Flag the measured hours that fall on a weekend (in UTC), when demand is lower."""
    return measured_hours(spark, data_folder).select("item_id", "time", "weekend")


def green_volume(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the measured hourly solar and wind volumes with their totals. A total is null if any term is null."""
    hourly_df = measured_hours(spark, data_folder)
    return hourly_df.select(
        "item_id", "time", *PRODUCTION_VOLUMES, "volume_wind", "volume_green"
    )


def derive_covariates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Derive the covariates for past and future hours using the same rules."""
    columns = (
        "item_id",
        "time",
        "weekend",
        "volume_wind",
        "volume_green",
        "air_temperature",
    )
    past_df = measured_hours(spark, data_folder).select(
        lit("past").alias("dataset"), *columns
    )
    return past_df.unionByName(
        announced_hours(spark, data_folder).select(
            lit("future").alias("dataset"), *columns
        )
    )


def holdout_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Label each hour as train or test, holding out the last 168 rows of each series."""
    return with_holdout_split(
        measured_hours(spark, data_folder).select("item_id", "time", TARGET)
    )


def regularize_hourly(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reindex each series to a regular hourly grid, with null measures for missing hours."""
    return TimeBlocks().regularize(measured_hours(spark, data_folder), MEASURES)


def fill_missing(spark: SparkSession, data_folder: str) -> DataFrame:
    """Forward-fill, then backfill, the target and covariates used for model fitting."""
    filled_df = TimeBlocks().fill(
        measured_hours(spark, data_folder), [TARGET, *_COVARIATES]
    )
    return filled_df.select(
        "item_id",
        "time",
        TARGET,
        *_COVARIATES,
        is_weekend("time").alias("weekend"),
        "observed",
    )


def lag_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build a supervised learning table: the target, its lags in clock hours, calendar features and covariates."""
    filled_df = TimeBlocks().fill(
        measured_hours(spark, data_folder), [TARGET, *_COVARIATES], _LAGS
    )
    calendar_cols = hour("time").alias("hour_of_day"), weekday("time").alias(
        "day_of_week"
    )
    weekend = is_weekend("time").alias("weekend")
    return filled_df.select(
        "item_id",
        "time",
        TARGET,
        "observed",
        *_LAGS,
        *calendar_cols,
        *_COVARIATES,
        weekend,
    )


def future_covariates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the filled covariates for the week after each series ends. Series with missing hours are reported."""
    history_df = measured_hours(spark, data_folder)
    future_df = announced_hours(spark, data_folder)
    return build_horizon_covariates(history_df, future_df, Reports(spark)).drop(
        "last_value"
    )
