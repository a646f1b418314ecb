"""Weather model series delivered as packs: a start time, an end time, an interval and an array of values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    max_by,
    nanvl,
    posexplode,
    size,
    struct,
    try_subtract,
    when,
)

from gridweek.functions.clock import from_epoch_seconds, is_in_day_window
from gridweek.settings import LOOKBACK_DAYS, WEATHER_DAYS_AHEAD

# Weather model and variable used for forecast air temperature.
DEFAULT_MODEL = "knmi_seamless"
DEFAULT_VARIABLE = "temperature_2m"

_SECONDS_PER_HOUR = 3600
# Timestamps are 64-bit microseconds.
_MAX_EPOCH_SECONDS = 2**63 // 10**6


def accepted(packs_df: DataFrame) -> DataFrame:
    """Return the valid packs, which have exactly one value per interval in ``[time_start, time_end)``."""
    return packs_df.where(_rejection_reason().isNull())


def rejected(packs_df: DataFrame) -> DataFrame:
    """Return the invalid packs, each with a rejection reason."""
    validated_df = packs_df.select(
        "pack_id",
        "item_id",
        "run_date",
        "model_name",
        "variable_name",
        _rejection_reason().alias("reason"),
    )
    return validated_df.where(col("reason").isNotNull())


def explode_packs(packs_df: DataFrame) -> DataFrame:
    """Explode valid packs into one row per value, with ``time`` and ``reading`` columns."""
    exploded_df = packs_df.select("*", posexplode("vals").alias("position", "entry"))
    epoch_seconds = col("time_start") + col("position").cast("bigint") * col(
        "interval_s"
    )
    readings_df = exploded_df.withColumns(
        {
            "time": from_epoch_seconds(epoch_seconds),
            "reading": nanvl("entry", lit(None)),
        }
    )
    return readings_df.drop("vals", "position", "entry")


def filter_by_variable(
    packs_df: DataFrame, model: str = DEFAULT_MODEL, variable: str = DEFAULT_VARIABLE
) -> DataFrame:
    return packs_df.where(
        (col("model_name") == model) & (col("variable_name") == variable)
    )


def get_temperature_windows(packs_df: DataFrame) -> DataFrame:
    """Return hourly ``air_temperature`` per run date and series, from the lookback start to ten days ahead.

    Only the latest valid hourly pack is used, and it is selected before exploding the values.
    """
    latest_df = (
        filter_hourly_packs(packs_df)
        .groupBy("item_id", "run_date")
        .agg(
            max_by(struct("time_start", "interval_s", "vals"), "pack_id").alias("pack")
        )
        .select("item_id", "run_date", "pack.*")
    )
    return get_temperatures_in_window(latest_df, "item_id", "run_date")


def filter_hourly_packs(packs_df: DataFrame) -> DataFrame:
    """Return the valid packs with a one-hour interval."""
    return accepted(packs_df.where(col("interval_s") == _SECONDS_PER_HOUR))


def get_temperatures_in_window(packs_df: DataFrame, *key_cols: str) -> DataFrame:
    """Explode valid packs into ``time`` and ``air_temperature`` rows, filtered to each pack's run date window."""
    hourly_df = explode_packs(packs_df).where(
        is_in_day_window("time", "run_date", LOOKBACK_DAYS, WEATHER_DAYS_AHEAD)
    )
    return hourly_df.select(*key_cols, "time", col("reading").alias("air_temperature"))


def _rejection_reason() -> Column:
    start = col("time_start")
    end = col("time_end")
    step = col("interval_s")
    expected_seconds = try_subtract(end, start)
    covered_seconds = size("vals").cast("bigint") * step
    return (
        when(step <= 0, "step is not positive")
        .when(end <= start, "end is not after start")
        .when(
            (start < -_MAX_EPOCH_SECONDS) | (end > _MAX_EPOCH_SECONDS),
            "times are out of range",
        )
        .when(isnull("vals"), "no values")
        .when(covered_seconds < expected_seconds, "too few values")
        .when(covered_seconds - step >= expected_seconds, "too many values")
    )
